SELECT coalesce(band, -1)::INTEGER AS km_band, coalesce(ride_hour, -1)::INTEGER AS hour_of_day, count(*) AS rides,
       avg(fare_amount) AS avg_fare, avg(residual) AS mean_residual, sqrt(avg(residual ** 2)) AS rmse
FROM (
    SELECT *, least(greatest(floor(distance_km / 5) * 5, 0), 50) AS band, hour(event_time) AS ride_hour
    FROM scored_events WHERE residual IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY CUBE (band, ride_hour)
HAVING count(*) > 0
