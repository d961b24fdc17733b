-- uses: wide_facts
SELECT pu_location_id, do_location_id, hour, count(*) AS approx_trips,
    sum(count(*)) OVER ()::BIGINT AS all_trips
FROM wide_facts
GROUP BY pu_location_id, do_location_id, hour
QUALIFY approx_trips * 1000 >= all_trips
