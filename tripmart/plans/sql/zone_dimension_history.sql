-- Each fact with the versions of its two zones that held on its pickup date.
-- uses: gold_fact_trips, zone_dimension_versions
SELECT fact_id, datetime_id, pu_location_id, do_location_id,
    p.version_no AS pu_version_no, p.zone_name AS pu_zone_name, p.borough AS pu_borough,
    p.region_group AS pu_region_group,
    d.version_no AS do_version_no, d.zone_name AS do_zone_name, d.borough AS do_borough,
    d.region_group AS do_region_group, total_amount
FROM (SELECT *, strptime(datetime_id::VARCHAR, '%Y%m%d%H%M')::DATE AS day FROM gold_fact_trips)
LEFT JOIN zone_dimension_versions p ON p.location_id = pu_location_id
    AND day >= p.valid_from AND day < ifnull(p.valid_to, 'infinity')
LEFT JOIN zone_dimension_versions d ON d.location_id = do_location_id
    AND day >= d.valid_from AND day < ifnull(d.valid_to, 'infinity')
