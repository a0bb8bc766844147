WITH deliveries AS (
    SELECT driver_id, fare_amount - first(fare_amount) OVER trip AS change,
           deviation > first(deviation) OVER trip AS is_further
    FROM scored_events
    WHERE trip_id IS NOT NULL AND fare_amount IS NOT NULL
    WINDOW trip AS (PARTITION BY trip_id ORDER BY received_at, arrival_id)
    QUALIFY lead(arrival_id) OVER trip IS NULL
)
SELECT driver_id, count(*) FILTER (change > 0) AS raised, count(*) FILTER (change < 0) AS lowered,
       sum(change) AS net_change, count(*) FILTER (is_further) AS away_from_model
FROM deliveries
WHERE change <> 0
GROUP BY driver_id
