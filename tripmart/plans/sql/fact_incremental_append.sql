-- The regular facts, followed by those that each follow-up delivery adds.
-- uses: fact_candidates
SELECT row_number() OVER (ORDER BY added_at NULLS FIRST, pickup_datetime, trip_id) AS fact_id,
    unnest(fact)
FROM (
    SELECT DISTINCT ON (trip_id) *, if(is_late, received_at, NULL) AS added_at
    FROM fact_candidates
    ORDER BY trip_id, added_at NULLS FIRST, tie
)
