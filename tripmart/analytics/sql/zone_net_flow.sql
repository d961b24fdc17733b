-- uses: wide_facts, unique_zones
WITH ends AS (
    SELECT unnest([pu_location_id, do_location_id]) AS location_id, time_of_day,
        unnest([true, false]) AS is_pickup
    FROM wide_facts
), slots AS (
    SELECT location_id, unnest(['madrugada', 'mañana', 'tarde', 'noche']) AS time_of_day
    FROM (SELECT location_id FROM ends UNION SELECT location_id FROM unique_zones)
)
SELECT location_id, time_of_day, zone_name, count(*) FILTER (is_pickup) AS pickups,
    count(*) FILTER (NOT is_pickup) AS dropoffs, dropoffs - pickups AS net_inflow
FROM slots
LEFT JOIN ends USING (location_id, time_of_day)
LEFT JOIN unique_zones USING (location_id)
GROUP BY location_id, time_of_day, zone_name
