SELECT trip_id, driver_id, distance_km, fare_amount, event_time,
       CASE WHEN trip_id IN (SELECT trip_id FROM history) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM events
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, arrival_id DESC) = 1
UNION ALL
SELECT trip_id, driver_id, distance_km, fare_amount, event_time, 'kept'
FROM history ANTI JOIN events USING (trip_id)
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY event_time DESC NULLS LAST, fare_amount DESC NULLS LAST, distance_km DESC NULLS LAST,
             driver_id DESC NULLS LAST
) = 1
