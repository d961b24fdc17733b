-- The repeated values of the two keys that can repeat.
-- uses: silver_trips_unified, gold_dim_location
SELECT model, column_name, repeated_value, count(*) AS occurrences
FROM (
    SELECT 'silver_trips_unified', 'trip_id', trip_id FROM silver_trips_unified
    UNION ALL SELECT 'gold_dim_location', 'location_id', location_id::VARCHAR FROM gold_dim_location
) keys(model, column_name, repeated_value)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
