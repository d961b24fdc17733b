-- uses: wide_facts
WITH speeds AS (
    SELECT borough, is_weekend, is_rush_hour, count(*) AS trips,
        60 * (sum(centimiles) / 100) / (sum(centiminutes) / 100) AS speed_mph,
        sum(cents) / 100 / (sum(centiminutes) / 100) AS revenue_per_minute
    FROM wide_facts
    GROUP BY ALL
)
SELECT s.*, s.speed_mph / nullif(calm.speed_mph, 0) AS speed_ratio
FROM speeds s LEFT JOIN (FROM speeds WHERE NOT is_rush_hour) calm USING (borough, is_weekend)
