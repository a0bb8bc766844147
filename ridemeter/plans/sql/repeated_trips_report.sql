SELECT trip_id, count(*) AS deliveries,
       count(DISTINCT (driver_id, distance_km, fare_amount, event_time)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received,
       first(fare_amount ORDER BY received_at, arrival_id) AS first_fare,
       last(fare_amount ORDER BY received_at, arrival_id) AS last_fare
FROM events
WHERE trip_id IS NOT NULL
GROUP BY trip_id
HAVING count(*) > 1
