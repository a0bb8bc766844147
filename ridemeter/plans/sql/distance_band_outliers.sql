WITH centred AS (
    SELECT arrival_id, least(greatest(floor(distance_km), 0), 50)::INTEGER AS km_band, fare_amount,
           median(fare_amount) OVER (PARTITION BY km_band) AS band_median
    FROM events WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL
)
SELECT *, median(abs(fare_amount - band_median)) OVER (PARTITION BY km_band) AS band_mad,
       (fare_amount - band_median) / (1.4826 * band_mad) AS robust_score
FROM centred
QUALIFY band_mad > 0 AND abs(robust_score) > 3
