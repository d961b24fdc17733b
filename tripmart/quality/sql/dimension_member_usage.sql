-- Every listed or used id of each code column with its facts.
-- uses: wide_facts, vendor_names, payment_types, gold_dim_location
WITH listed AS (
    SELECT column_name, member_id, min(label) AS label
    FROM (
        SELECT 'vendor_id', vendor_id, vendor_name FROM vendor_names
        UNION ALL SELECT 'payment_id', payment_id, payment_description FROM payment_types
        UNION ALL
        SELECT unnest(['pu_location_id', 'do_location_id']), location_id, zone_name
        FROM gold_dim_location WHERE location_id IS NOT NULL
    ) members(column_name, member_id, label)
    GROUP BY ALL
), used AS (
    UNPIVOT
        (SELECT date_only, vendor_id, payment_id, pu_location_id, do_location_id FROM wide_facts)
    ON COLUMNS('_id$') INTO NAME column_name VALUE member_id
)
SELECT column_name, member_id, label, listed.member_id IS NOT NULL AS is_listed,
    count(date_only) AS facts, min(date_only) AS first_date, max(date_only) AS last_date
FROM listed FULL JOIN used USING (column_name, member_id)
GROUP BY ALL
