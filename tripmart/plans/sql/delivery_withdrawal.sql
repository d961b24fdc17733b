-- Silver without the largest delivery, with the fact ids from before.
-- uses: accepted_zone_records, silver_trips
WITH judged AS (
    SELECT *, received_at = (
        SELECT received_at FROM zone_trips GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS withdrawn
    FROM accepted_zone_records
    WHERE NOT is_late
), numbered AS (
    SELECT trip_id, row_number() OVER (ORDER BY pickup_datetime, trip_id) AS fact_id
    FROM silver_trips
)
SELECT DISTINCT ON (trip_id) judged.* EXCLUDE (file_month, received_at, is_late, tie, withdrawn),
    trip_id IN (SELECT trip_id FROM judged WHERE withdrawn) AS fell_back, fact_id
FROM judged JOIN numbered USING (trip_id)
WHERE NOT withdrawn
ORDER BY trip_id, tie
