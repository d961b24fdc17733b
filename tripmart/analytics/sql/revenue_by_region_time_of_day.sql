-- uses: wide_facts
SELECT region_group, time_of_day, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
    sum(centimiles) / 100 AS miles, sum(cents) / 100 AS revenue,
    sum(cents) / 100 / count(*) AS avg_total
FROM wide_facts
GROUP BY ALL
