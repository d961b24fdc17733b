-- Each silver trip once for every required column that it lacks.
-- uses: silver_trips
SELECT trip_id, column_name, vendor_id, pickup_datetime, total_amount
FROM (
    SELECT *,
        unnest(['trip_id', 'pickup_datetime', 'dropoff_datetime', 'pu_location_id',
                'do_location_id']) AS column_name,
        unnest([trip_id ISNULL, pickup_datetime ISNULL, dropoff_datetime ISNULL,
                pu_location_id ISNULL, do_location_id ISNULL]) AS is_missing
    FROM silver_trips
)
WHERE is_missing
