-- uses: wide_facts
SELECT year, borough,
    row_number() OVER (
        PARTITION BY year, borough ORDER BY count(*) DESC, pu_location_id, do_location_id
    )::INTEGER AS route_rank,
    pu_location_id, do_location_id, pu_zone_name, do_zone_name, count(*) AS trips,
    sum(cents) / 100 AS revenue
FROM wide_facts
GROUP BY year, borough, pu_location_id, do_location_id, pu_zone_name, do_zone_name
QUALIFY route_rank <= 10
