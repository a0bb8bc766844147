SELECT window_start, window_end, count(*) AS rides, avg(fare_amount) AS avg_fare FROM windowed_events GROUP BY ALL
