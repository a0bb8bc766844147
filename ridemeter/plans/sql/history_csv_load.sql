WITH export_lines AS (
    SELECT file_name, line_no, line,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_name, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
            FROM history_files
        )
    )
),
texts AS (
    SELECT file_name, line.line_no, len(line.fields) <> len(header.fields) AS is_ragged,
           line.fields[list_position(header.fields, 'trip_id')] AS trip_id,
           nullif(trim(line.fields[list_position(header.fields, 'driver_id')], ' '), '') AS driver_text,
           nullif(trim(line.fields[list_position(header.fields, 'distance_km')], ' '), '') AS km_text,
           nullif(trim(line.fields[list_position(header.fields, 'fare_amount')], ' '), '') AS fare_text,
           nullif(trim(line.fields[list_position(header.fields, 'timestamp')], ' '), '') AS time_text
    FROM export_lines AS line JOIN export_lines AS header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no > 1 AND trim(line.line, ' ') <> ''
),
matched AS (
    SELECT *,
           try_cast(regexp_extract(km_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS km,
           try_cast(regexp_extract(fare_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS fare,
           regexp_extract(
               time_text,
               '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
               ['clock', 'zone']
           ) AS time
    FROM texts
)
SELECT file_name, line_no, trip_id,
       try_cast(regexp_extract(driver_text, '^[+-]?\d+$') AS INTEGER) AS driver_id,
       CASE WHEN isfinite(km) THEN km END AS distance_km,
       CASE WHEN isfinite(fare) THEN fare END AS fare_amount,
       make_timestamp(epoch_us(try_cast(time.clock || coalesce(nullif(time.zone, ''), 'Z') AS TIMESTAMPTZ)))
           AS event_time,
       CASE WHEN is_ragged THEN 'ragged'
            WHEN (driver_text IS NOT NULL AND driver_id IS NULL) OR (km_text IS NOT NULL AND distance_km IS NULL)
              OR (fare_text IS NOT NULL AND fare_amount IS NULL) OR (time_text IS NOT NULL AND event_time IS NULL)
                THEN 'unreadable'
            ELSE 'ok' END AS status
FROM matched
