-- The zone-layout bronze table without its load time, and with each row's file.
-- uses: landed_records
SELECT fields[1] AS vendorid, fields[2] AS tpep_pickup_datetime, fields[3] AS tpep_dropoff_datetime,
    fields[4] AS passenger_count, fields[5] AS trip_distance, fields[6] AS ratecodeid,
    fields[7] AS store_and_fwd_flag, fields[8] AS pulocationid, fields[9] AS dolocationid,
    fields[10] AS payment_type, fields[11] AS fare_amount, fields[12] AS extra,
    fields[13] AS mta_tax, fields[14] AS tip_amount, fields[15] AS tolls_amount,
    fields[16] AS improvement_surcharge, fields[17] AS total_amount,
    fields[18] AS congestion_surcharge, 'nyctaxi_yellow_2016_2019' AS source, 'bronze' AS layer,
    'v2_locationid' AS schema_version, file_name
FROM landed_records
WHERE name_layout = 'v2'
