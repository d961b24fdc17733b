-- Where the rows of each delivered month went.
-- uses: typed_zone_records, accepted_zone_records
WITH credited AS (
    SELECT file_month, count(*) AS trips
    FROM (
        SELECT min(file_month) AS file_month FROM accepted_zone_records
        WHERE NOT is_late GROUP BY trip_id
    )
    GROUP BY ALL
)
SELECT file_month, count(*) AS raw_rows,
    count(*) FILTER (reason = 'missing_time') AS missing_time,
    count(*) FILTER (reason = 'time_order') AS time_order,
    count(*) FILTER (reason = 'out_of_period') AS out_of_period,
    count(*) FILTER (reason = 'bad_distance') AS bad_distance,
    count(*) FILTER (reason = 'bad_total') AS bad_total,
    count(*) FILTER (reason IS NULL) - ifnull(trips, 0) AS duplicates,
    ifnull(trips, 0) AS kept, ifnull(trips, 0) / count(*) AS kept_share
FROM typed_zone_records LEFT JOIN credited USING (file_month)
WHERE NOT is_late
GROUP BY file_month, trips
