SELECT line_id, trip_id, fare_amount, event_time, closed_until, count(*)::INTEGER AS windows_missed
FROM windowed_feed JOIN deliveries ON received_at::DATE = delivery
WHERE window_end <= closed_until
GROUP BY ALL
