WITH refit AS (
    SELECT if(max(distance_km) > min(distance_km), regr_slope(fare_amount, distance_km), 0) AS slope,
           avg(fare_amount) - slope * avg(distance_km) AS intercept
    FROM (SELECT distance_km, fare_amount FROM history UNION ALL SELECT distance_km, fare_amount FROM events)
    WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL
)
SELECT unnest(['intercept', 'distance_km']) AS term, unnest([intercept, slope]) AS coefficient FROM refit
