-- The facts of a rebuild over all deliveries, marked from the first year that has a late record.
-- uses: fact_candidates
SELECT row_number() OVER (ORDER BY pickup_datetime, trip_id) AS fact_id, unnest(fact),
    (fact.year >= (SELECT min(fact.year) FROM fact_candidates WHERE is_late)) IS TRUE AS rewritten
FROM (SELECT DISTINCT ON (trip_id) * FROM fact_candidates ORDER BY trip_id, tie)
