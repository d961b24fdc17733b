-- Zone-layout records that break no rule, keyed and cleaned. Sorting by `tie` puts survivors first.
-- uses: typed_zone_records, number_spellings
WITH cleaned AS (
    SELECT
        md5(concat(r.raw.vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, miles.spelling,
                   r.payment_type, pulocationid, dolocationid, total.spelling)) AS trip_id,
        ifnull(vendorid, -1) AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60, 2)
            AS trip_duration_min,
        if(r.passenger_count < 1 OR r.passenger_count > 6, NULL, ifnull(r.passenger_count, 1))
            AS passenger_count,
        trip_distance, ratecodeid AS ratecode_id, store_and_fwd_flag,
        ifnull(r.payment_type, -1) AS payment_type,
        pulocationid AS pu_location_id, dolocationid AS do_location_id,
        if(fare_amount < 0, NULL, fare_amount) AS fare_amount, if(extra < 0, NULL, extra) AS extra,
        if(mta_tax < 0, NULL, mta_tax) AS mta_tax,
        if(tip_amount < 0, NULL, tip_amount) AS tip_amount,
        if(tolls_amount < 0, NULL, tolls_amount) AS tolls_amount,
        improvement_surcharge, congestion_surcharge, total_amount,
        file_month, received_at, is_late
    FROM typed_zone_records r
    JOIN number_spellings miles ON miles.plain = r.trip_distance::VARCHAR
    JOIN number_spellings total ON total.plain = r.total_amount::VARCHAR
    WHERE reason IS NULL
)
SELECT *,
    dense_rank() OVER (
        ORDER BY passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, payment_type,
            pu_location_id, do_location_id, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, congestion_surcharge, total_amount
    ) AS tie
FROM cleaned
