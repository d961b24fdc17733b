-- The size of each table of the star schema.
-- uses: silver_trips, gold_dim_datetime, gold_dim_location, gold_fact_trips
SELECT 'silver_trips' AS table_name, 'silver' AS layer, count(*) AS row_count, 20 AS column_count,
    NULL::INTEGER AS year_partitions
FROM silver_trips
UNION ALL
SELECT 'gold_dim_datetime', 'gold', count(*), 15, count(DISTINCT year)::INTEGER
FROM gold_dim_datetime
UNION ALL SELECT 'gold_dim_location', 'gold', count(*), 5, NULL FROM gold_dim_location
UNION ALL SELECT 'gold_dim_vendor', 'gold', 5, 3, NULL
UNION ALL SELECT 'gold_dim_payment', 'gold', 6, 5, NULL
UNION ALL
SELECT 'gold_fact_trips', 'gold', count(*), 13, count(DISTINCT year)::INTEGER
FROM gold_fact_trips
