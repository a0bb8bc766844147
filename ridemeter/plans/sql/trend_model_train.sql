SELECT base_fare AS intercept, hour_coef, minute_coef, windows_used, rides_used
FROM trend_model, (SELECT count(*) AS windows_used, sum(rides)::BIGINT AS rides_used FROM history_windows)
