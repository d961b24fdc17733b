-- The smallest record of each trip among regular and follow-up deliveries together.
-- uses: accepted_zone_records
SELECT DISTINCT ON (trip_id) * EXCLUDE (file_month, received_at, is_late, tie)
FROM accepted_zone_records
ORDER BY trip_id, tie
