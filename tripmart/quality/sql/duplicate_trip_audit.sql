-- The trip ids with several accepted records, and how those differ.
-- uses: accepted_zone_records
SELECT trip_id, count(*) AS copies,
    count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, tie)) AS versions,
    CASE
        WHEN count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, trip_distance,
            payment_type, pu_location_id, do_location_id, total_amount)) > 1 THEN 'collision'
        WHEN versions > 1 THEN 'conflict'
        ELSE 'identical'
    END AS kind,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM accepted_zone_records
WHERE NOT is_late
GROUP BY trip_id
HAVING count(*) > 1
