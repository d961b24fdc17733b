-- uses: silver_trips_unified
SELECT year(pickup_datetime)::INTEGER AS year, schema_version, count(*) AS records,
    count(DISTINCT trip_id) AS distinct_trips, count(*) FILTER (within_limits) AS plausible,
    sum(if(within_limits, total_amount, 0)) AS revenue,
    avg(trip_distance) FILTER (within_limits) AS avg_distance,
    count(*) FILTER (within_limits AND payment_type = 1) / nullif(plausible, 0) AS card_share
FROM (
    SELECT *, trip_distance <= 200 AND total_amount <= 1000 AS within_limits
    FROM silver_trips_unified
)
GROUP BY 1, 2
