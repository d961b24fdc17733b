-- Every declared check with its failures, evaluated on the checked tables cell by cell.
-- uses: silver_trips, silver_trips_unified, gold_dim_datetime, gold_dim_location
-- uses: vendor_names, payment_types, gold_fact_trips
WITH checked AS (
    SELECT 'silver_trips' AS model, COLUMNS('_id$|_datetime$|_count$|_type$')::VARCHAR
    FROM silver_trips
    UNION ALL BY NAME
    SELECT 'silver_trips_unified' AS model, COLUMNS('_id$|_datetime$|_count$|_type$')::VARCHAR
    FROM silver_trips_unified
    UNION ALL BY NAME
    SELECT 'gold_dim_datetime' AS model, COLUMNS(*)::VARCHAR FROM gold_dim_datetime
    UNION ALL BY NAME
    SELECT 'gold_dim_location' AS model, COLUMNS(*)::VARCHAR FROM gold_dim_location
    UNION ALL BY NAME SELECT 'gold_dim_vendor' AS model, COLUMNS(*)::VARCHAR FROM vendor_names
    UNION ALL BY NAME SELECT 'gold_dim_payment' AS model, COLUMNS(*)::VARCHAR FROM payment_types
    UNION ALL BY NAME SELECT 'gold_fact_trips' AS model, COLUMNS(*)::VARCHAR FROM gold_fact_trips
), cells AS (
    SELECT model, column_name, cell, count(*) AS n
    FROM checked UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    GROUP BY ALL
), required(model, names) AS (
    -- The first column of each table is also its unique key.
    VALUES
        ('silver_trips',
         ['trip_id', 'pickup_datetime', 'dropoff_datetime', 'pu_location_id', 'do_location_id']),
        ('silver_trips_unified', ['trip_id', 'vendor_id', 'pickup_datetime', 'dropoff_datetime',
                                  'pu_location_id', 'do_location_id']),
        ('gold_dim_datetime', ['datetime_id', 'pickup_datetime', 'year', 'quarter', 'hour',
                               'is_weekend', 'is_rush_hour']),
        ('gold_dim_vendor', ['vendor_id', 'vendor_name']),
        ('gold_dim_payment', ['payment_id', 'generates_tip']),
        ('gold_dim_location', ['location_id', 'zone_name', 'borough', 'region_group']),
        ('gold_fact_trips', ['fact_id', 'datetime_id', 'vendor_id', 'payment_id', 'pu_location_id',
                             'do_location_id', 'passenger_count', 'trip_distance',
                             'trip_duration_min', 'tip_amount', 'total_amount', 'year'])
), listed(model, column_name, allowed) AS (
    VALUES
        ('silver_trips', 'vendor_id', [-1, 1, 2, 3, 4]::VARCHAR[]),
        ('silver_trips', 'passenger_count', generate_series(1, 6)::VARCHAR[]),
        ('silver_trips', 'payment_type', [-1, 1, 2, 3, 4, 5]::VARCHAR[]),
        ('silver_trips_unified', 'vendor_id', [1, 2]::VARCHAR[]),
        ('silver_trips_unified', 'passenger_count', generate_series(1, 6)::VARCHAR[]),
        ('silver_trips_unified', 'payment_type', generate_series(1, 5)::VARCHAR[]),
        ('gold_dim_datetime', 'year', generate_series(2016, 2019)::VARCHAR[]),
        ('gold_dim_datetime', 'quarter', generate_series(1, 4)::VARCHAR[]),
        ('gold_dim_datetime', 'hour', generate_series(0, 23)::VARCHAR[]),
        ('gold_dim_vendor', 'vendor_id', [-1, 1, 2, 3, 4]::VARCHAR[]),
        ('gold_dim_payment', 'payment_id', [-1, 1, 2, 3, 4, 5]::VARCHAR[]),
        ('gold_dim_payment', 'generates_tip', ['true', 'false']),
        ('gold_dim_location', 'borough',
         ['Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR', 'Unknown']),
        ('gold_dim_location', 'region_group',
         ['Manhattan', 'Outer Boroughs', 'Airports', 'Desconocido']),
        ('gold_fact_trips', 'passenger_count', generate_series(1, 6)::VARCHAR[]),
        ('gold_fact_trips', 'year', generate_series(2016, 2019)::VARCHAR[])
), related(column_name, parent, parent_column, severity) AS (
    VALUES
        ('datetime_id', 'gold_dim_datetime', 'datetime_id', 'warn'),
        ('vendor_id', 'gold_dim_vendor', 'vendor_id', 'error'),
        ('payment_id', 'gold_dim_payment', 'payment_id', 'error'),
        ('pu_location_id', 'gold_dim_location', 'location_id', 'warn'),
        ('do_location_id', 'gold_dim_location', 'location_id', 'warn')
), counted AS (
    SELECT model, column_name, 'not_null' AS check_name, 'error' AS severity,
        sum(n) FILTER (cell IS NULL) AS failures
    FROM (SELECT model, unnest(names) AS column_name FROM required)
    LEFT JOIN cells USING (model, column_name) GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'unique', if(model = 'silver_trips', 'warn', 'error'),
        count(cell) FILTER (n > 1)
    FROM (SELECT model, names[1] AS column_name FROM required)
    LEFT JOIN cells USING (model, column_name) GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'accepted_values', 'error',
        count(cell) FILTER (NOT list_contains(allowed, cell))
    FROM listed LEFT JOIN cells USING (model, column_name) GROUP BY ALL
    UNION ALL
    SELECT 'gold_fact_trips', r.column_name, 'relationships', severity,
        sum(child.n) FILTER (child.cell IS NOT NULL AND p.cell IS NULL)
    FROM related r
    LEFT JOIN cells child ON child.model = 'gold_fact_trips' AND child.column_name = r.column_name
    LEFT JOIN cells p ON p.model = parent AND p.column_name = parent_column AND p.cell = child.cell
    GROUP BY ALL
)
SELECT * REPLACE (ifnull(failures, 0)::BIGINT AS failures),
    if(counted.failures > 0, if(severity = 'warn', 'warn', 'fail'), 'pass') AS status
FROM counted
