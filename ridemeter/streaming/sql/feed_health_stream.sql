SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS line_count,
       count(*) FILTER (NOT is_object) AS not_objects,
       count(*) FILTER (is_object AND distance_km IS NULL) AS no_distance,
       count(*) FILTER (is_object AND fare_amount IS NULL) AS no_fare,
       count(*) FILTER (is_object AND event_time IS NULL) AS no_time,
       count(*) FILTER (received_at > event_time + INTERVAL 60 SECOND) AS delayed,
       count(*) FILTER (received_at < event_time) AS ahead
FROM feed
GROUP BY ALL
