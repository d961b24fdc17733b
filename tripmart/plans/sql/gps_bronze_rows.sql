-- The GPS-layout bronze table without its load time, and with each row's file.
-- uses: landed_records
SELECT fields[1] AS vendor_id, fields[2] AS pickup_datetime, fields[3] AS dropoff_datetime,
    fields[4] AS passenger_count, fields[5] AS trip_distance, fields[6] AS pickup_longitude,
    fields[7] AS pickup_latitude, fields[8] AS rate_code, fields[9] AS store_and_fwd_flag,
    fields[10] AS dropoff_longitude, fields[11] AS dropoff_latitude, fields[12] AS payment_type,
    fields[13] AS fare_amount, fields[14] AS surcharge, fields[15] AS mta_tax,
    fields[16] AS tip_amount, fields[17] AS tolls_amount, fields[18] AS total_amount,
    'nyctaxi_yellow_2009_2015' AS source, 'bronze' AS layer, 'v1_gps' AS schema_version, file_name
FROM landed_records
WHERE name_layout = 'v1'
