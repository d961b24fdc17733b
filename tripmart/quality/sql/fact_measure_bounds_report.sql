-- The facts outside the meaningful range of each measure.
-- uses: gold_fact_trips
SELECT 'gold_fact_trips' AS model, column_name, 'in_range' AS check_name, 'warn' AS severity,
    failures, if(failures = 0, 'pass', 'warn') AS status
FROM (
    SELECT count(*) FILTER (trip_distance NOT BETWEEN 0.01 AND 200) AS trip_distance,
        count(*) FILTER (trip_duration_min NOT BETWEEN 0.01 AND 1440) AS trip_duration_min,
        count(*) FILTER (tip_amount NOT BETWEEN 0 AND 1000) AS tip_amount,
        count(*) FILTER (total_amount NOT BETWEEN 0 AND 1000) AS total_amount,
        count(*) FILTER (congestion_surcharge NOT BETWEEN 0 AND 1000) AS congestion_surcharge
    FROM gold_fact_trips
) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
