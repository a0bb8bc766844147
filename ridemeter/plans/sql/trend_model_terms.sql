SELECT unnest(['intercept', 'hour_of_day', 'minute_of_hour']) AS term,
       unnest([base_fare, hour_coef, minute_coef]) AS coefficient
FROM trend_model
