-- How many months after its pickup each trip was first delivered.
-- uses: accepted_zone_records
WITH firsts AS (
    SELECT date_trunc('month', min(pickup_datetime))::DATE AS pickup_month,
        date_diff('month', min(pickup_datetime), min(received_at))::INTEGER AS lag_months
    FROM accepted_zone_records
    GROUP BY trip_id
)
SELECT pickup_month, lag_months, count(*) AS trips,
    sum(count(*)) OVER (PARTITION BY pickup_month ORDER BY lag_months)
        / sum(count(*)) OVER (PARTITION BY pickup_month) AS complete_share
FROM firsts
GROUP BY pickup_month, lag_months
