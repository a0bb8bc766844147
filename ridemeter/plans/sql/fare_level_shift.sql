WITH hours AS (
    SELECT date_trunc('hour', event_time) AS start, count(*) AS rides, sum(residual) AS total
    FROM scored_events WHERE residual IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT split.start AS shift_time,
       (sum(other.rides) FILTER (other.start < split.start))::BIGINT AS rides_before,
       (sum(other.rides) FILTER (other.start >= split.start))::BIGINT AS rides_after,
       sum(other.total) FILTER (other.start < split.start) / rides_before AS residual_before,
       sum(other.total) FILTER (other.start >= split.start) / rides_after AS residual_after
FROM hours AS split, hours AS other
GROUP BY split.start
HAVING rides_before > 0
-- The squared error left by a split is the sum of all squared residuals minus this.
ORDER BY rides_before * residual_before ** 2 + rides_after * residual_after ** 2 DESC, shift_time
LIMIT 1
