-- uses: gold_fact_trips
SELECT pu_location_id,
    count(*) FILTER (year = 2018) AS trips_2018, count(*) FILTER (year = 2019) AS trips_2019,
    round(sum(total_amount) FILTER (year = 2018), 2) / trips_2018 AS avg_total_2018,
    round(sum(total_amount) FILTER (year = 2019), 2) / trips_2019 AS avg_total_2019,
    count(*) FILTER (charged) AS charged_trips,
    round(sum(if(charged, congestion_surcharge, 0)), 2) AS surcharge_collected,
    charged_trips / nullif(trips_2019, 0) AS charged_share
FROM (
    SELECT *, year = 2019 AND congestion_surcharge > 0 AND isfinite(congestion_surcharge) AS charged
    FROM gold_fact_trips
    WHERE year IN (2018, 2019)
)
GROUP BY pu_location_id
