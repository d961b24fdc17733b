-- The facts of the busiest pickup zone in the latest year.
-- uses: gold_fact_trips
SELECT f.*
FROM gold_fact_trips f
JOIN (
    SELECT year, pu_location_id FROM gold_fact_trips
    GROUP BY ALL ORDER BY year DESC, count(*) DESC, pu_location_id LIMIT 1
) USING (year, pu_location_id)
