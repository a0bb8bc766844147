WITH known AS (
    SELECT model_date, distance_km, fare_amount
    FROM (SELECT DISTINCT received_at::DATE AS model_date FROM events)
    JOIN (
        SELECT '-infinity'::DATE AS learned, distance_km, fare_amount FROM history
        UNION ALL
        SELECT received_at::DATE, distance_km, fare_amount FROM events
    ) ON learned <= model_date
    WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL
),
lines AS (
    SELECT model_date, count(*) AS rides,
           CASE WHEN max(distance_km) > min(distance_km) THEN regr_slope(fare_amount, distance_km) ELSE 0 END AS slope,
           avg(fare_amount) - slope * avg(distance_km) AS intercept
    FROM known GROUP BY model_date
)
SELECT model_date, rides, intercept, slope, sqrt(avg((fare_amount - intercept - slope * distance_km) ** 2)) AS rmse
FROM known JOIN lines USING (model_date)
GROUP BY ALL
