-- The size of both bronze tables and their total.
-- uses: landed_records
SELECT unnest(['trips_v1', 'trips_v2', 'total']) AS table_name,
    unnest([count(*) FILTER (name_layout = 'v1'), count(*) FILTER (name_layout = 'v2'),
            count(name_layout)]) AS row_count,
    unnest([22, 22, NULL]) AS column_count
FROM landed_records
