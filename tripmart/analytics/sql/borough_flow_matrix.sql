-- uses: wide_facts
SELECT year, borough AS pu_borough, do_borough, count(*) AS trips, sum(cents) / 100 AS revenue,
    sum(centimiles) / 100 / count(*) AS avg_distance,
    count(*) / sum(count(*)) OVER (PARTITION BY year, borough) AS origin_share
FROM wide_facts
GROUP BY year, borough, do_borough
