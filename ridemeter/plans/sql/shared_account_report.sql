WITH rides AS (
    SELECT driver_id, floor(epoch(event_time)) AS start, start + distance_km * 30 AS finish,
           row_number() OVER () AS ride
    FROM (SELECT DISTINCT driver_id, trip_id, event_time, distance_km FROM events)
    WHERE driver_id IS NOT NULL AND event_time IS NOT NULL AND distance_km > 0
),
beginnings AS (
    SELECT own.driver_id, count(*) AS under_way
    FROM rides AS own JOIN rides AS other
      ON other.driver_id = own.driver_id AND other.start <= own.start AND own.start < other.finish
    GROUP BY own.driver_id, own.ride
)
SELECT driver_id, count(*) AS rides, count(*) FILTER (under_way > 1) AS overlapping_rides,
       max(under_way) AS fewest_cars, overlapping_rides / count(*) AS overlap_share,
       overlap_share > 0.25 AND overlapping_rides >= 10 AS is_shared
FROM beginnings
GROUP BY driver_id
HAVING fewest_cars > 1
