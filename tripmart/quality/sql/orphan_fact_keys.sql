-- Each fact once for every key that its dimension lacks.
-- uses: gold_fact_trips, gold_dim_datetime, gold_dim_location, vendor_names, payment_types
WITH keys AS (
    UNPIVOT (SELECT COLUMNS('_id$')::BIGINT FROM gold_fact_trips)
    ON COLUMNS(* EXCLUDE (fact_id)) INTO NAME column_name VALUE missing_id
), parents(column_name, missing_id) AS (
    SELECT 'datetime_id', datetime_id FROM gold_dim_datetime
    UNION ALL SELECT 'vendor_id', vendor_id FROM vendor_names
    UNION ALL SELECT 'payment_id', payment_id FROM payment_types
    UNION ALL
    SELECT unnest(['pu_location_id', 'do_location_id']), location_id FROM gold_dim_location
)
SELECT *, if(column_name IN ('vendor_id', 'payment_id'), 'error', 'warn') AS severity
FROM keys ANTI JOIN parents USING (column_name, missing_id)
