-- One fact per silver trip, numbered by pickup time and trip id.
-- uses: fact_candidates
SELECT row_number() OVER (ORDER BY pickup_datetime, trip_id) AS fact_id, unnest(fact)
FROM (SELECT DISTINCT ON (trip_id) * FROM fact_candidates WHERE NOT is_late ORDER BY trip_id, tie)
