SELECT window_start, window_end,
       CASE WHEN bool_and(is_late) THEN 'inserted' ELSE 'updated' END AS merge_action,
       count(*) FILTER (NOT is_late) AS rides_before, avg(fare_amount) FILTER (NOT is_late) AS avg_fare_before,
       count(*) AS rides_after, avg(fare_amount) AS avg_fare_after
FROM (SELECT *, received_at > window_end + INTERVAL 1 MINUTE AS is_late FROM windowed_events)
GROUP BY window_start, window_end
HAVING bool_or(is_late)
