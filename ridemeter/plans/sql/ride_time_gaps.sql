WITH neighbours AS (
    SELECT lag(event_time) OVER (ORDER BY event_time) AS gap_start, event_time AS gap_end
    FROM (SELECT DISTINCT event_time FROM events WHERE event_time IS NOT NULL)
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       date_diff('minute', date_trunc('minute', gap_start), date_trunc('minute', gap_end)) - 5 AS empty_windows
FROM neighbours
WHERE gap_end > gap_start + INTERVAL 5 MINUTE
