-- Trips are cut at midnight, and each date is swept from start to end.
-- uses: silver_trips
WITH pieces AS (
    SELECT midnight, greatest(pickup_datetime, midnight) AS opens, dropoff_datetime AS closes
    FROM (
        SELECT *,
            unnest(range(pickup_datetime::DATE::TIMESTAMP, dropoff_datetime, INTERVAL 1 DAY))
                AS midnight
        FROM silver_trips
    )
), levels AS (
    SELECT midnight, instant, count(*) FILTER (step = 1) AS opened,
        sum(sum(step)) OVER (PARTITION BY midnight ORDER BY instant) AS under_way
    FROM (SELECT midnight, unnest([opens, closes]) AS instant, unnest([1, -1]) AS step FROM pieces)
    GROUP BY midnight, instant
)
SELECT midnight::DATE AS service_date, max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at,
    sum(opened)::BIGINT AS trips_touching
FROM levels
GROUP BY ALL
