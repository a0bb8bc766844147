-- The ride tables as the jobs read them, and the two models fitted on the history.
-- Unreadable and non-finite values are null. Times are UTC without a zone.
WITH
feed_json AS (
    SELECT line_id, make_timestamp(epoch_us(received_at)) AS received_at, value,
           CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS ride
    FROM ride_feed
),
history AS (
    SELECT trip_id,
           CASE WHEN regexp_full_match(driver_id, ' *[+-]?\d+ *') THEN try_cast(driver_id AS INTEGER) END
               AS driver_id,
           CASE WHEN isfinite(km) THEN km END AS distance_km,
           CASE WHEN isfinite(fare) THEN fare END AS fare_amount,
           make_timestamp(epoch_us(try_cast(time.clock || coalesce(nullif(time.zone, ''), 'Z') AS TIMESTAMPTZ)))
               AS event_time,
           raw
    FROM (
        SELECT trip_id, driver_id, ride_history AS raw,
               try_cast(regexp_extract(distance_km, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS km,
               try_cast(regexp_extract(fare_amount, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS fare,
               regexp_extract(
                   "timestamp",
                   '^ *(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)? *$',
                   ['clock', 'zone']
               ) AS time
        FROM ride_history
    )
),
feed AS (
    SELECT line_id, received_at, value, ride IS NOT NULL AS is_object,
           ride ->> 'trip_id' AS trip_id,
           CASE WHEN json_type(ride, 'driver_id') LIKE '%BIGINT' THEN try_cast(ride ->> 'driver_id' AS INTEGER) END
               AS driver_id,
           CASE WHEN json_type(ride, 'distance_km') <> 'VARCHAR' AND isfinite(km) THEN km END AS distance_km,
           CASE WHEN json_type(ride, 'fare_amount') <> 'VARCHAR' AND isfinite(fare) THEN fare END AS fare_amount,
           ride ->> 'timestamp' AS "timestamp",
           make_timestamp(epoch_us(try_cast(time.clock || coalesce(nullif(time.zone, ''), 'Z') AS TIMESTAMPTZ)))
               AS event_time
    FROM (
        SELECT *,
               try_cast(ride ->> 'distance_km' AS DOUBLE) AS km,
               try_cast(ride ->> 'fare_amount' AS DOUBLE) AS fare,
               regexp_extract(
                   ride ->> 'timestamp',
                   '^ *(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)? *$',
                   ['clock', 'zone']
               ) AS time
        FROM feed_json
    )
),
events AS (
    SELECT arrival_id, make_timestamp(epoch_us(received_at)) AS received_at, trip_id, driver_id,
           CASE WHEN isfinite(distance_km) THEN distance_km END AS distance_km,
           CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare_amount,
           make_timestamp(epoch_us(event_time)) AS event_time
    FROM ride_events
),
complete_saves AS (
    SELECT model_id, model_name, make_timestamp(epoch_us(saved_at)) AS saved_at, intercept, coefficients
    FROM saved_models
    WHERE isfinite(intercept)
      AND len(coefficients) = CASE model_name WHEN 'fare' THEN 1 WHEN 'trend' THEN 2 END
      AND len(coefficients) = len([weight FOR weight IN coefficients IF isfinite(weight)])
),

-- The fare model, and rides with its prediction.
priced_history AS (
    SELECT * FROM history WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL
),
fare_line AS (
    SELECT CASE WHEN max(distance_km) > min(distance_km) THEN regr_slope(fare_amount, distance_km) ELSE 0 END AS slope,
           avg(fare_amount) - slope * avg(distance_km) AS intercept
    FROM priced_history
),
scored_history AS (
    SELECT priced_history.*, fare_amount - (intercept + slope * distance_km) AS residual
    FROM priced_history, fare_line
),
training_error AS (
    SELECT sqrt(avg(residual * residual)) AS training_rmse FROM scored_history
),
scored_events AS (
    SELECT events.*, intercept + slope * distance_km AS predicted_fare,
           fare_amount - predicted_fare AS residual, abs(residual) AS deviation
    FROM events, fare_line
),
scored_feed AS (
    SELECT feed.*, intercept + slope * distance_km AS predicted_fare, abs(fare_amount - predicted_fare) AS deviation
    FROM feed, fare_line
    WHERE distance_km IS NOT NULL
),

-- Clock-aligned 5-minute windows that have a fare, and the trend model.
history_windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS rides, avg(fare_amount) AS avg_fare
    FROM history WHERE event_time IS NOT NULL AND fare_amount IS NOT NULL GROUP BY ALL
),
event_windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS rides, avg(fare_amount) AS avg_fare
    FROM events WHERE event_time IS NOT NULL AND fare_amount IS NOT NULL GROUP BY ALL
),
trend_model AS (
    -- A constant feature has no covariance with anything, so any variance gives it the coefficient 0.
    SELECT (hy * mm - my * hm) / (hh * mm - hm * hm) AS hour_coef,
           (my * hh - hy * hm) / (hh * mm - hm * hm) AS minute_coef,
           mean_fare - hour_coef * mean_hour - minute_coef * mean_minute AS base_fare,
           mean_fare
    FROM (
        SELECT avg(h) AS mean_hour, avg(m) AS mean_minute, avg(y) AS mean_fare,
               coalesce(nullif(var_pop(h), 0), 1) AS hh, coalesce(nullif(var_pop(m), 0), 1) AS mm,
               covar_pop(h, m) AS hm, covar_pop(h, y) AS hy, covar_pop(m, y) AS my
        FROM (SELECT hour(window_start) AS h, minute(window_start) AS m, avg_fare AS y FROM history_windows)
    )
),

-- Each ride once for each of its five sliding windows.
windowed_events AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(back) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end
    FROM events, range(5) AS offsets(back) WHERE event_time IS NOT NULL
),
windowed_feed AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(back) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end
    FROM feed, range(5) AS offsets(back) WHERE event_time IS NOT NULL
),

-- The feed in one delivery per date, and up to when windows had closed before each.
deliveries AS (
    SELECT received_at::DATE AS delivery,
           max(max(event_time)) OVER (ORDER BY received_at::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 MINUTE AS closed_until
    FROM feed GROUP BY received_at::DATE
),
delivered_windows AS (
    SELECT window_start, window_end, count(*) AS rides, avg(fare_amount) AS avg_fare
    FROM windowed_feed JOIN deliveries ON received_at::DATE = delivery
    WHERE (closed_until IS NULL OR window_end > closed_until)
      AND window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM feed)
    GROUP BY ALL
)
