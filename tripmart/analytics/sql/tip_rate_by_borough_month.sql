-- uses: wide_facts
SELECT year, month, borough, count(*) AS trips, round(sum(tip_amount), 2) AS tips,
    sum(cents) / 100 AS revenue, tips / nullif(revenue, 0) AS tip_rate
FROM wide_facts
WHERE generates_tip
GROUP BY year, month, borough
