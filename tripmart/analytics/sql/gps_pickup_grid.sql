-- uses: silver_trips_unified
SELECT floor(pickup_longitude * 512)::INTEGER AS cell_x,
    floor(pickup_latitude * 512)::INTEGER AS cell_y, count(*) AS pickups,
    count(DISTINCT pickup_datetime::DATE) AS active_days, avg(pickup_longitude) AS mean_longitude,
    avg(pickup_latitude) AS mean_latitude
FROM silver_trips_unified
WHERE pickup_longitude BETWEEN -75 AND -73 AND pickup_latitude BETWEEN 40 AND 42
GROUP BY ALL
