SELECT unnest(['intercept', 'distance_km']) AS term, unnest([intercept, slope]) AS coefficient FROM fare_line
