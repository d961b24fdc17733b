-- Each fact beside its silver trip, with the columns at fault.
-- uses: gold_fact_trips, silver_trips, gold_dim_location
SELECT f.*,
    if(faults = '', 'published', 'held') AS status, nullif(faults, '') AS failed_columns,
    NOT list_has_all((SELECT list(location_id) || [] FROM gold_dim_location),
                     [pu_location_id, do_location_id]) AS warned
FROM gold_fact_trips f
JOIN (
    SELECT row_number() OVER (ORDER BY pickup_datetime, trip_id) AS fact_id,
        concat_ws(',', if(do_location_id IS NULL, 'do_location_id', NULL),
            if(payment_type IN (-1, 1, 2, 3, 4, 5), NULL, 'payment_id'),
            if(pu_location_id IS NULL, 'pu_location_id', NULL),
            if(vendor_id IN (-1, 1, 2, 3, 4), NULL, 'vendor_id')) AS faults
    FROM silver_trips
) USING (fact_id)
