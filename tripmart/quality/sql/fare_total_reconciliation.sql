-- The silver trips whose charges do not add up to their total.
-- uses: silver_trips
SELECT trip_id, vendor_id, pickup_datetime, cents[1] AS total_cents,
    list_sum(cents[2:])::BIGINT AS charges_cents, total_cents - charges_cents AS gap_cents
FROM (
    SELECT *,
        [round(try_cast(if(abs(x) <= 1e9, x, 0)::VARCHAR AS DECIMAL(35, 20)) * 100)::BIGINT
            FOR x IN [total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                      improvement_surcharge, congestion_surcharge]] AS cents
    FROM silver_trips
)
WHERE gap_cents <> 0
