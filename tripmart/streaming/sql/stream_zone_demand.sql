-- Distinct trips per pickup zone and clock hour.
-- uses: accepted_zone_records
SELECT ifnull(pu_location_id, 264) AS pu_location_id,
    date_trunc('hour', pickup_datetime) AS window_start,
    date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT trip_id) AS trips
FROM accepted_zone_records
WHERE NOT is_late
GROUP BY ALL
