-- The main fields of every trip file, bound to the layout that its header declares.
-- uses: landed_records
SELECT file_name, if(gps, 'v1_gps', 'v2_locationid') AS schema_version, fields[1] AS vendor_id,
    fields[2] AS pickup_datetime, fields[3] AS dropoff_datetime, fields[5] AS trip_distance,
    if(gps, fields[6], NULL) AS pickup_longitude, if(gps, NULL, fields[8]) AS pu_location_id,
    fields[if(gps, 12, 10)] AS payment_type, fields[if(gps, 18, 17)] AS total_amount
FROM (SELECT *, header_layout = 'v1' AS gps FROM landed_records)
WHERE name_layout IS NOT NULL AND header_layout <> 'unknown'
