WITH bands AS (
    SELECT least(greatest(floor(distance_km / 5), 0), 10) AS band, list(residual ORDER BY residual) AS sorted
    FROM scored_history GROUP BY ROLLUP (band)
),
offsets AS (
    SELECT band, sorted[(len(sorted) + 19) // 20] AS low, sorted[(19 * len(sorted) + 19) // 20] AS high
    FROM bands WHERE band IS NULL OR len(sorted) >= 20
)
SELECT arrival_id, predicted_fare,
       predicted_fare + coalesce(own.low, overall.low) AS fare_low,
       predicted_fare + coalesce(own.high, overall.high) AS fare_high,
       residual BETWEEN coalesce(own.low, overall.low) AND coalesce(own.high, overall.high) AS in_range
FROM scored_events
LEFT JOIN offsets AS own ON own.band = least(greatest(floor(distance_km / 5), 0), 10)
JOIN offsets AS overall ON overall.band IS NULL
WHERE distance_km IS NOT NULL
