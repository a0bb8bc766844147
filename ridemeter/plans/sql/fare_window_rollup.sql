SELECT grain, time_bucket(length, event_time) AS period_start, count(*) AS rides, count(fare_amount) AS fares,
       sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM events,
     (VALUES ('5min', INTERVAL 5 MINUTE), ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 1 DAY)) AS grains(grain, length)
WHERE event_time IS NOT NULL
GROUP BY ALL
