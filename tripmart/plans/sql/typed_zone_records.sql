-- Regular and follow-up zone-layout records read as their types, with the first rule they break.
WITH delivered AS (
    SELECT *, t AS raw, false AS is_late FROM zone_trips t
    UNION ALL
    SELECT *, t AS raw, true AS is_late FROM late_zone_trips t
), typed AS (
    SELECT raw, is_late, file_month, received_at, store_and_fwd_flag,
        try_cast(regexp_extract(
            COLUMNS('id$|^passenger_count$|^payment_type$'), '^\s*([+-]?\d+)\s*$', 1) AS INTEGER),
        try_cast(regexp_extract(
            COLUMNS('_datetime$'), '^\s*(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d)\s*$', 1
        ) AS TIMESTAMP),
        try_cast(regexp_extract(
            COLUMNS('_amount$|_surcharge$|^extra$|^mta_tax$|^trip_distance$'),
            '^\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity|NaN))\s*$', 1) AS DOUBLE)
    FROM delivered
)
SELECT *,
    CASE
        WHEN (tpep_dropoff_datetime > tpep_pickup_datetime) IS NULL THEN 'missing_time'
        WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'time_order'
        WHEN year(tpep_pickup_datetime) NOT IN (2016, 2017, 2018, 2019) THEN 'out_of_period'
        WHEN (trip_distance > 0 AND trip_distance <= 200) IS NOT TRUE THEN 'bad_distance'
        WHEN (total_amount BETWEEN 0 AND 1000) IS NOT TRUE THEN 'bad_total'
    END AS reason
FROM typed
