-- uses: gold_fact_trips
WITH totals AS (
    SELECT fact_id, pu_location_id, do_location_id, round(total_amount * 100)::BIGINT AS total_cents
    FROM gold_fact_trips
), quartiles AS (
    SELECT pu_location_id, do_location_id,
        list_sort(list(total_cents))[(count(*) + 3) // 4] AS q1_cents,
        list_sort(list(total_cents))[(3 * count(*) + 3) // 4] AS q3_cents
    FROM totals
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT *, if(total_cents > q3_cents, 'high', 'low') AS side
FROM totals JOIN quartiles USING (pu_location_id, do_location_id)
WHERE greatest(total_cents - q3_cents, q1_cents - total_cents)
    > 3 * greatest(q3_cents - q1_cents, 100)
