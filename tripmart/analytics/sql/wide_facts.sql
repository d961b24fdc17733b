-- Every fact with the attributes of all its dimensions, and its measures in whole hundredths.
-- uses: gold_fact_trips, gold_dim_datetime, vendor_names, payment_types, trip_zone_roles
SELECT f.*, t.* EXCLUDE (datetime_id, year), vendor_name, payment_code, generates_tip, is_digital,
    pu_zone_name, do_zone_name, ifnull(pu_borough, 'Unknown') AS borough,
    ifnull(z.do_borough, 'Unknown') AS do_borough,
    ifnull(pu_region_group, 'Desconocido') AS region_group,
    round(f.total_amount * 100) AS cents, round(trip_distance * 100) AS centimiles,
    round(trip_duration_min * 100) AS centiminutes
FROM gold_fact_trips f
JOIN trip_zone_roles z USING (fact_id)
LEFT JOIN gold_dim_datetime t USING (datetime_id)
LEFT JOIN vendor_names USING (vendor_id)
LEFT JOIN payment_types USING (payment_id)
