SELECT event_time::DATE AS event_date, count(*) AS rides, coalesce(sum(fare_amount), 0) AS recorded_total,
       count(*) FILTER (fare_amount IS NULL AND distance_km IS NOT NULL) AS filled_by_distance,
       count(*) FILTER (fare_amount IS NULL AND distance_km IS NULL) AS filled_by_time,
       sum(coalesce(
           fare_amount,
           predicted_fare,
           base_fare + hour_coef * hour(event_time) + minute_coef * (minute(event_time) // 5 * 5)
       )) AS estimated_total
FROM scored_events, trend_model
WHERE event_time IS NOT NULL
GROUP BY ALL
