-- Each trip from its latest follow-up delivery, or from the regular ones if it has none.
-- uses: accepted_zone_records
SELECT DISTINCT ON (trip_id) * EXCLUDE (file_month, received_at, is_late, tie),
    if(is_late, received_at, NULL) AS updated_at
FROM accepted_zone_records
ORDER BY trip_id, updated_at DESC NULLS LAST, tie
