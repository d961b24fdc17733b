-- What a sound build must show: every layer agrees with the facts.
-- uses: gold_fact_trips
SELECT year, count(*) AS silver_trips, sum(round(total_amount * 100))::BIGINT AS silver_cents,
    silver_trips AS facts, silver_cents AS fact_cents,
    count(DISTINCT datetime_id) AS dimension_minutes,
    0::BIGINT AS differing_minutes, 0::BIGINT AS misnumbered_facts, true AS consistent
FROM gold_fact_trips
GROUP BY year
