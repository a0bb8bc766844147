WITH rides AS (
    SELECT * FROM events WHERE driver_id IS NOT NULL AND distance_km IS NOT NULL AND fare_amount IS NOT NULL
),
shared AS (
    SELECT if(max(distance_km) > min(distance_km), regr_slope(fare_amount, distance_km), 0) AS shared_slope,
           avg(fare_amount) - shared_slope * avg(distance_km) AS shared_intercept
    FROM rides
),
lines AS (
    SELECT driver_id, count(*) >= 10 AND count(DISTINCT distance_km) > 1 AS own_line,
           if(own_line, regr_intercept(fare_amount, distance_km), any_value(shared_intercept)) AS intercept,
           if(own_line, regr_slope(fare_amount, distance_km), any_value(shared_slope)) AS slope
    FROM rides, shared GROUP BY driver_id
)
SELECT driver_id, count(*) AS rides, own_line, intercept, slope,
       sqrt(avg((fare_amount - intercept - slope * distance_km) ** 2)) AS rmse
FROM rides JOIN lines USING (driver_id)
GROUP BY ALL
