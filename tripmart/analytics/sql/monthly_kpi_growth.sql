-- uses: wide_facts
WITH monthly AS (
    SELECT year, month, count(*) AS trips, sum(cents) / 100 AS revenue,
        sum(centimiles) / 100 / count(*) AS avg_distance,
        sum(centiminutes) / 100 / count(*) AS avg_duration_min
    FROM wide_facts
    GROUP BY ALL
)
SELECT m.*, round(sum(m.revenue) OVER (PARTITION BY m.year ORDER BY m.month), 2) AS revenue_ytd,
    m.revenue / nullif(previous.revenue, 0) AS ratio_prev_month,
    m.revenue / nullif(year_ago.revenue, 0) AS ratio_prev_year
FROM monthly m
LEFT JOIN monthly previous ON previous.year * 12 + previous.month = m.year * 12 + m.month - 1
LEFT JOIN monthly year_ago ON year_ago.year = m.year - 1 AND year_ago.month = m.month
