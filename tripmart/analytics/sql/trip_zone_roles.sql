-- uses: gold_fact_trips, unique_zones
SELECT fact_id, pu_location_id, do_location_id,
    p.zone_name AS pu_zone_name, p.borough AS pu_borough, p.service_zone AS pu_service_zone,
    p.region_group AS pu_region_group,
    d.zone_name AS do_zone_name, d.borough AS do_borough, d.service_zone AS do_service_zone,
    d.region_group AS do_region_group, total_amount
FROM gold_fact_trips
LEFT JOIN unique_zones p ON p.location_id = pu_location_id
LEFT JOIN unique_zones d ON d.location_id = do_location_id
