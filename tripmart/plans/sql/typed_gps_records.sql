-- GPS-layout records read as their types.
SELECT t AS raw, store_and_fwd_flag, payment_type,
    try_cast(regexp_extract(
        COLUMNS('^vendor_id$|^passenger_count$|^rate_code$'), '^\s*([+-]?\d+)\s*$', 1) AS INTEGER),
    try_cast(regexp_extract(
        COLUMNS('_datetime$'), '^\s*(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d)\s*$', 1
    ) AS TIMESTAMP),
    try_cast(regexp_extract(
        COLUMNS('_amount$|itude$|^surcharge$|^mta_tax$|^trip_distance$'),
        '^\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity|NaN))\s*$', 1) AS DOUBLE)
FROM gps_trips t
