WITH past AS (
    UNPIVOT (SELECT distance_km, fare_amount FROM history) ON distance_km, fare_amount INTO NAME measure VALUE value
),
recent AS (
    UNPIVOT (SELECT event_time::DATE AS event_date, distance_km, fare_amount FROM events WHERE event_time IS NOT NULL)
    ON distance_km, fare_amount INTO NAME measure VALUE value
),
bins AS (
    SELECT measure, bin,
           if(bin = 0, '-infinity'::DOUBLE, sorted[(bin * len(sorted) + 9) // 10]) AS above,
           if(bin = 9, 'infinity'::DOUBLE, sorted[((bin + 1) * len(sorted) + 9) // 10]) AS up_to
    FROM (SELECT measure, list(value ORDER BY value) AS sorted FROM past GROUP BY measure), range(10) AS numbers(bin)
),
expected AS (
    SELECT measure, bin, (count(*) FILTER (value > above AND value <= up_to) + 0.5::DOUBLE) / (count(*) + 5) AS q
    FROM past JOIN bins USING (measure) GROUP BY measure, bin
),
seen AS (
    SELECT measure, event_date, bin, count(*) AS rides,
           (count(*) FILTER (value > above AND value <= up_to) + 0.5::DOUBLE) / (count(*) + 5) AS p
    FROM recent JOIN bins USING (measure) GROUP BY measure, event_date, bin
)
SELECT measure, event_date, rides, sum((p - q) * ln(p / q)) AS psi
FROM seen JOIN expected USING (measure, bin)
GROUP BY ALL
