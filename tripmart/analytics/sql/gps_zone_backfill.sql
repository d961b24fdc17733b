-- Every point is tested against every edge that spans its latitude.
-- uses: silver_trips_unified, outline_edges
WITH trips AS (
    FROM silver_trips_unified WHERE schema_version = 'v1_gps'
), points AS (
    SELECT pickup_longitude AS x, pickup_latitude AS y FROM trips
    UNION SELECT dropoff_longitude, dropoff_latitude FROM trips
), inside AS (
    SELECT x, y, zone_id
    FROM points JOIN outline_edges ON y >= least(a.lat, b.lat) AND y < greatest(a.lat, b.lat)
    WHERE isfinite(x) AND x < a.lon + (b.lon - a.lon) * (y - a.lat) / (b.lat - a.lat)
    GROUP BY x, y, outline_id, zone_id
    HAVING count(*) % 2 = 1
), placed AS (
    SELECT x, y, min(zone_id) AS zone_id FROM inside GROUP BY ALL
)
SELECT trip_id, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
    dropoff_latitude, ifnull(p.zone_id, 264) AS pu_location_id,
    ifnull(d.zone_id, 264) AS do_location_id
FROM trips
LEFT JOIN placed p ON p.x = pickup_longitude AND p.y = pickup_latitude
LEFT JOIN placed d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
