-- The missing silver values behind the facts of each year and vendor.
-- uses: silver_trips
SELECT year(pickup_datetime)::INTEGER AS year, vendor_id, count(*) AS trips,
    trips - count(pu_location_id) AS default_pickup_zone,
    trips - count(do_location_id) AS default_dropoff_zone,
    trips - count(passenger_count) AS default_passengers,
    trips - count(tip_amount) AS default_tip,
    trips - count(congestion_surcharge) AS default_congestion,
    count(*) FILTER (payment_type = -1) AS unknown_payment
FROM silver_trips
WHERE trip_duration_min > 0
GROUP BY 1, 2
