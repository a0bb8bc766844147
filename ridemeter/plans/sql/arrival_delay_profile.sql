WITH days AS (
    SELECT received_at::DATE AS arrival_date, count(*) AS rides,
           list_sort(list(ceil((epoch_us(received_at) - epoch_us(event_time)) / 1e6)::BIGINT)) AS delays
    FROM events WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT arrival_date, rides, delays[(50 * rides + 99) // 100] AS p50_seconds,
       delays[(90 * rides + 99) // 100] AS p90_seconds, delays[(99 * rides + 99) // 100] AS p99_seconds,
       delays[rides] AS max_seconds
FROM days
