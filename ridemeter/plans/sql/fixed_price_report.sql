SELECT fare_amount, count(*) AS rides, min(distance_km) AS min_km, max(distance_km) AS max_km,
       avg(residual) AS mean_residual,
       count(*) / sum(count(*)) OVER (PARTITION BY floor(fare_amount)) AS unit_share
FROM scored_events
WHERE residual IS NOT NULL
GROUP BY fare_amount
QUALIFY rides >= 10 AND unit_share > 0.2
