WITH cells AS (
    SELECT 'trip_id' AS column_name, raw.trip_id AS text, trip_id AS value, false AS implausible FROM history
    UNION ALL SELECT 'driver_id', raw.driver_id, driver_id::VARCHAR, false FROM history
    UNION ALL SELECT 'distance_km', raw.distance_km, (distance_km + 0.0)::VARCHAR, distance_km <= 0 FROM history
    UNION ALL SELECT 'fare_amount', raw.fare_amount, (fare_amount + 0.0)::VARCHAR, fare_amount <= 0 FROM history
    UNION ALL SELECT 'timestamp', raw."timestamp", event_time::VARCHAR, false FROM history
)
SELECT column_name, count(*) AS row_count,
       count(*) FILTER (is_blank) AS missing,
       count(*) FILTER (NOT is_blank AND value IS NULL) AS unreadable,
       count(value) FILTER (NOT is_blank) AS readable,
       count(*) FILTER (implausible) AS not_positive,
       count(DISTINCT value) FILTER (NOT is_blank) AS distinct_values
FROM (SELECT *, coalesce(trim(text, ' '), '') = '' AS is_blank FROM cells)
GROUP BY column_name
