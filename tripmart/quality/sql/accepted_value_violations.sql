-- The unlisted values of the five columns that can hold any.
-- uses: silver_trips, silver_trips_unified, gold_dim_location
SELECT model, column_name, bad_value, count(*) AS occurrences
FROM (
    SELECT 'silver_trips', 'vendor_id', vendor_id::VARCHAR
    FROM silver_trips WHERE vendor_id NOT IN (-1, 1, 2, 3, 4)
    UNION ALL
    SELECT 'silver_trips', 'payment_type', payment_type::VARCHAR
    FROM silver_trips WHERE payment_type NOT IN (-1, 1, 2, 3, 4, 5)
    UNION ALL
    SELECT 'silver_trips_unified', 'vendor_id', vendor_id::VARCHAR
    FROM silver_trips_unified WHERE vendor_id NOT IN (1, 2)
    UNION ALL
    SELECT 'silver_trips_unified', 'payment_type', payment_type::VARCHAR
    FROM silver_trips_unified WHERE payment_type NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'gold_dim_location', 'borough', borough
    FROM gold_dim_location
    WHERE borough NOT IN
        ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR', 'Unknown')
) found(model, column_name, bad_value)
GROUP BY ALL
