-- uses: gold_dim_datetime
SELECT lag(pickup_datetime) OVER (ORDER BY pickup_datetime) + INTERVAL 1 MINUTE AS gap_start,
    pickup_datetime AS gap_end, date_diff('minute', gap_start, gap_end) AS missing_minutes
FROM gold_dim_datetime
QUALIFY missing_minutes >= 60
