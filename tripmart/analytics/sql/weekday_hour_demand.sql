-- uses: wide_facts, fact_dates
WITH slots AS (
    SELECT borough, (slot // 24 + 1)::INTEGER AS day_of_week, (slot % 24)::INTEGER AS hour, facts
    FROM (SELECT borough, count(*) AS facts, unnest(range(168)) AS slot FROM wide_facts GROUP BY 1)
), weekdays AS (
    SELECT (dayofweek(date_only) + 1)::INTEGER AS day_of_week, count(*) AS dates
    FROM fact_dates GROUP BY ALL
)
SELECT borough, day_of_week, hour, count(fact_id) AS trips, trips / dates AS avg_trips,
    trips / facts AS share
FROM slots
LEFT JOIN wide_facts USING (borough, day_of_week, hour)
LEFT JOIN weekdays USING (day_of_week)
GROUP BY borough, day_of_week, hour, dates, facts
