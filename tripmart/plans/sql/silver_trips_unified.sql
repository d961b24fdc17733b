-- Records of both layouts with valid times, cleaned but with repeats and outliers.
-- uses: typed_zone_records, typed_gps_records, number_spellings
WITH records AS (
    SELECT * EXCLUDE (raw, rate_code, surcharge, payment_type),
        'v1_gps' AS schema_version, raw.vendor_id AS vendor_text,
        rate_code AS ratecode_id, surcharge AS extra,
        ifnull(MAP {'CREDIT': 1, 'CREDIT CARD': 1, 'CASH': 2, 'NO CHARGE': 3, 'DISPUTE': 4}
            [upper(trim(payment_type, ' '))], 5) AS payment_type
    FROM typed_gps_records
    UNION ALL BY NAME
    SELECT * EXCLUDE (raw),
        'v2_locationid' AS schema_version, raw.vendorid AS vendor_text, vendorid AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        ratecodeid AS ratecode_id
    FROM typed_zone_records
    WHERE NOT is_late
)
SELECT md5(concat(vendor_text, pickup_datetime, dropoff_datetime, spelling)) AS trip_id,
    vendor_id, schema_version, pickup_datetime, dropoff_datetime,
    round(date_diff('second', pickup_datetime, dropoff_datetime) / 60, 2) AS trip_duration_min,
    if(r.passenger_count < 1 OR r.passenger_count > 6, NULL, ifnull(r.passenger_count, 1))
        AS passenger_count,
    if(r.trip_distance <= 0, NULL, r.trip_distance) AS trip_distance,
    ratecode_id, store_and_fwd_flag, payment_type,
    pulocationid AS pu_location_id, dolocationid AS do_location_id,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    if(fare_amount < 0, NULL, fare_amount) AS fare_amount, if(extra < 0, NULL, extra) AS extra,
    if(mta_tax < 0, NULL, mta_tax) AS mta_tax, if(tip_amount < 0, NULL, tip_amount) AS tip_amount,
    if(tolls_amount < 0, NULL, tolls_amount) AS tolls_amount,
    improvement_surcharge, congestion_surcharge,
    if(total_amount < 0, NULL, total_amount) AS total_amount
FROM records r
LEFT JOIN number_spellings ON plain = r.trip_distance::VARCHAR
WHERE pickup_datetime < dropoff_datetime
    AND pickup_datetime >= DATE '2009-01-01' AND pickup_datetime < DATE '2020-01-01'
