SELECT intercept, slope, rides_used, (SELECT count(*) FROM history) - rides_used AS rides_rejected
FROM fare_line, (SELECT count(*) AS rides_used FROM priced_history)
