-- The archived files with the layout that their header declares and that their name selects.
WITH named AS (
    SELECT *, [trim(name, ' ') FOR name IN string_split(header_line, ',')] AS names FROM trip_files
)
SELECT *,
    CASE
        WHEN file_name GLOB 'yellow_tripdata_2009-*.csv.gz' THEN 'v1'
        WHEN file_name GLOB 'yellow_tripdata_201[0-5]-*.csv.gz' THEN 'v1'
        WHEN file_name GLOB 'yellow_tripdata_201[6-9]-*.csv.gz' THEN 'v2'
    END AS name_layout,
    CASE
        WHEN lower(array_to_string(names, ',')) = 'vendor_id,pickup_datetime,dropoff_datetime,'
            || 'passenger_count,trip_distance,pickup_longitude,pickup_latitude,rate_code,'
            || 'store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,'
            || 'surcharge,mta_tax,tip_amount,tolls_amount,total_amount' THEN 'v1'
        WHEN regexp_full_match(lower(array_to_string(names, ',')), 'vendorid,tpep_pickup_datetime,'
            || 'tpep_dropoff_datetime,passenger_count,trip_distance,ratecodeid,store_and_fwd_flag,'
            || 'pulocationid,dolocationid,payment_type,fare_amount,extra,mta_tax,tip_amount,'
            || 'tolls_amount,improvement_surcharge,total_amount(,congestion_surcharge)?') THEN 'v2'
        ELSE 'unknown'
    END AS header_layout
FROM named
