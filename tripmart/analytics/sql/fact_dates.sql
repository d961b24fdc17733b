-- Every date from the first pickup to the last.
-- uses: wide_facts
SELECT unnest(generate_series(min(date_only), max(date_only), INTERVAL 1 DAY))::DATE AS date_only
FROM wide_facts
