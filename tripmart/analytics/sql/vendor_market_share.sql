-- uses: wide_facts
SELECT year, quarter, vendor_id, vendor_name, count(*) AS trips, sum(cents) / 100 AS revenue,
    count(*) / sum(count(*)) OVER period AS trip_share,
    sum(cents) / 100 / nullif(sum(sum(cents)) OVER period / 100, 0) AS revenue_share,
    rank() OVER (period ORDER BY count(*) DESC)::INTEGER AS vendor_rank
FROM wide_facts
GROUP BY year, quarter, vendor_id, vendor_name
WINDOW period AS (PARTITION BY year, quarter)
