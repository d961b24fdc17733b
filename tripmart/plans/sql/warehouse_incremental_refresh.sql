-- For each delivery, its trips against their previous versions, and its months summed afresh.
-- uses: fact_candidates
WITH versions AS (
    SELECT *, lag(fact) OVER history AS previous, lead(since) OVER history AS until
    FROM (
        SELECT DISTINCT ON (trip_id, since) trip_id, fact, is_late,
            date_trunc('month', pickup_datetime) AS period,
            if(is_late, received_at, '-infinity') AS since
        FROM fact_candidates
        ORDER BY trip_id, since, tie
    )
    WINDOW history AS (PARTITION BY trip_id ORDER BY since)
), changes AS (
    SELECT since AS received_at, period, count(*) FILTER (previous IS NULL) AS inserted,
        count(*) FILTER (previous <> fact) AS corrected,
        count(*) FILTER (previous = fact) AS unchanged
    FROM versions
    WHERE is_late
    GROUP BY 1, 2
)
SELECT received_at, year(period)::INTEGER AS year, month(period)::INTEGER AS month,
    inserted, corrected, unchanged, count(*) AS trips, sum(fact.total_amount) AS revenue,
    sum(if(fact.payment_id = 1, fact.tip_amount, 0)) AS card_tips,
    card_tips / nullif(sum(fact.total_amount) FILTER (fact.payment_id = 1), 0) AS tip_rate
FROM changes JOIN versions USING (period)
WHERE since <= received_at AND (until IS NULL OR until > received_at)
GROUP BY 1, 2, 3, 4, 5, 6
