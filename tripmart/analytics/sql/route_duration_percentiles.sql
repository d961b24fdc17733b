-- uses: wide_facts
SELECT * EXCLUDE (sorted), sorted[(trips * 50 + 99) // 100] AS p50_min,
    sorted[(trips * 90 + 99) // 100] AS p90_min, sorted[(trips * 99 + 99) // 100] AS p99_min
FROM (
    SELECT pu_location_id, do_location_id, is_rush_hour, count(*) AS trips,
        list_sort(list(trip_duration_min)) AS sorted
    FROM wide_facts
    GROUP BY ALL
)
