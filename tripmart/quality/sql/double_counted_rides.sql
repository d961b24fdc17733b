-- Trips that differ in no more than payment, amounts or the spelling of the vendor.
-- uses: silver_late_upsert
SELECT trip_id,
    first(trip_id) OVER (ride ORDER BY updated_at DESC NULLS LAST, trip_id) AS surviving_trip_id,
    count(*) OVER ride AS ride_trips, pickup_datetime, updated_at, total_amount,
    if(trip_id = surviving_trip_id, 0, total_amount) AS excess_amount
FROM silver_late_upsert
WINDOW ride AS (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, trip_distance, pu_location_id,
        do_location_id
)
QUALIFY ride_trips > 1
