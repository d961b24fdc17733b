-- uses: wide_facts
SELECT ['zone', 'borough', 'region', 'all']
        [1 + bit_count(grouping(region_group, borough, pu_location_id))] AS geo_level,
    year, region_group, borough, pu_location_id, count(*) AS trips, sum(cents) / 100 AS revenue,
    count(DISTINCT date_only) AS active_days
FROM wide_facts
GROUP BY ROLLUP (year), ROLLUP (region_group, borough, pu_location_id)
HAVING count(*) > 0
