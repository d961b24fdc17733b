-- uses: silver_trips
SELECT *, count(*) OVER stratum / ceil(count(*) OVER stratum / 100) AS weight
FROM (
    SELECT trip_id, year(pickup_datetime)::INTEGER AS year,
        ifnull(pu_location_id, 264) AS pu_location_id, pickup_datetime, trip_distance, total_amount
    FROM silver_trips
)
WINDOW stratum AS (PARTITION BY year, pu_location_id)
QUALIFY row_number() OVER (stratum ORDER BY trip_id) <= ceil(count(*) OVER stratum / 100)
