-- One less the overlap between each month's histogram and that of the month before.
-- uses: typed_zone_records
WITH cells AS (
    SELECT file_month,
        unnest(['vendor_id', 'passenger_count', 'ratecode_id', 'payment_type', 'trip_distance',
                'tip_amount', 'total_amount']) AS column_name,
        unnest([vendorid, passenger_count, ratecodeid, payment_type, trip_distance, tip_amount,
                total_amount]) AS x
    FROM typed_zone_records
    WHERE NOT is_late
), shares AS (
    SELECT file_month, column_name,
        CASE
            WHEN column_name NOT SIMILAR TO '.*(distance|amount)' OR NOT isfinite(x) THEN x
            WHEN x < 0 THEN -1 - floor(log2(1.001 - x))
            ELSE floor(log2(x + 1.001))
        END AS bin,
        count(*) / sum(count(*)) OVER (PARTITION BY file_month, column_name) AS share
    FROM cells
    GROUP BY 1, 2, 3
)
SELECT m.file_month, m.column_name,
    1 - sum(if(m.bin IS NOT DISTINCT FROM previous.bin, least(m.share, previous.share), 0))
        AS drift,
    round(drift, 9) > 0.25 AS alert
FROM shares m
JOIN shares previous
    ON previous.column_name = m.column_name
    AND previous.file_month + INTERVAL 1 MONTH = m.file_month
GROUP BY 1, 2
