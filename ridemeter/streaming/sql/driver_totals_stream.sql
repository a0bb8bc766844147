SELECT driver_id, count(*) AS rides,
       coalesce(sum(fare_amount), 0) AS total_fare,
       coalesce(sum(deviation), 0) AS total_deviation,
       max(event_time) AS last_event_time,
       last(trip_id ORDER BY event_time, arrival_id) FILTER (event_time IS NOT NULL) AS last_trip_id
FROM scored_events
WHERE driver_id IS NOT NULL
GROUP BY driver_id
