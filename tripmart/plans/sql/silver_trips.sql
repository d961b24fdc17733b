-- The smallest regular record of each trip.
-- uses: accepted_zone_records
SELECT DISTINCT ON (trip_id) * EXCLUDE (file_month, received_at, is_late, tie)
FROM accepted_zone_records
WHERE NOT is_late
ORDER BY trip_id, tie
