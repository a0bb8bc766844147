SELECT line_id, trip_id, driver_id, distance_km, fare_amount, event_time, event_time::DATE AS event_date,
       CASE WHEN trim(value, ' ') = '' THEN 'blank'
            WHEN NOT is_object THEN 'malformed'
            WHEN trip_id IS NULL OR driver_id IS NULL OR distance_km IS NULL OR fare_amount IS NULL
                 OR event_time IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status
FROM feed
