-- The fact that each accepted record would give, before survivors are chosen and numbered.
-- uses: accepted_zone_records
WITH rounded AS (
    SELECT *,
        [ifnull(round(try_cast(x::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, ifnull(x, 0))
            FOR x IN [trip_distance, tip_amount, total_amount, congestion_surcharge]] AS measures
    FROM accepted_zone_records
    WHERE trip_duration_min > 0
)
SELECT trip_id, pickup_datetime, received_at, is_late, tie,
    {
        datetime_id: strftime(pickup_datetime, '%Y%m%d%H%M')::BIGINT,
        vendor_id: vendor_id, payment_id: payment_type,
        pu_location_id: ifnull(pu_location_id, 264), do_location_id: ifnull(do_location_id, 264),
        passenger_count: ifnull(passenger_count, 1),
        trip_distance: measures[1], trip_duration_min: trip_duration_min, tip_amount: measures[2],
        total_amount: measures[3], congestion_surcharge: measures[4],
        year: year(pickup_datetime)::INTEGER
    } AS fact
FROM rounded
