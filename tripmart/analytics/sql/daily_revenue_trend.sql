-- uses: wide_facts, fact_dates
WITH daily AS (
    SELECT region_group, date_only AS pickup_date, count(fact_id) AS trips,
        ifnull(sum(cents) / 100, 0) AS revenue
    FROM (
        SELECT region_group, unnest((SELECT list(date_only) FROM fact_dates)) AS date_only
        FROM wide_facts GROUP BY region_group
    )
    LEFT JOIN wide_facts USING (region_group, date_only)
    GROUP BY ALL
)
SELECT *, round(sum(revenue) OVER week, 2) / count(*) OVER week AS revenue_avg_7d,
    round(sum(revenue) OVER series, 2) AS revenue_running
FROM daily
WINDOW series AS (PARTITION BY region_group ORDER BY pickup_date),
    week AS (PARTITION BY region_group ORDER BY pickup_date ROWS 6 PRECEDING)
