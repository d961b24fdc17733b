-- The smallest dimension row of each zone id.
-- uses: gold_dim_location
SELECT DISTINCT ON (location_id) *
FROM gold_dim_location
WHERE location_id IS NOT NULL
ORDER BY location_id, zone_name, borough, service_zone
