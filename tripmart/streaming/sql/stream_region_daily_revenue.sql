-- Distinct trips and their revenue per pickup date and region.
-- uses: accepted_zone_records, unique_zones
SELECT pickup_date, ifnull(region_group, 'Desconocido') AS region_group, count(*) AS trips,
    sum(round(total_amount * 100)) / 100 + sum(total_amount - round(total_amount * 100) / 100)
        AS revenue
FROM (
    SELECT DISTINCT trip_id, pickup_datetime::DATE AS pickup_date,
        ifnull(pu_location_id, 264) AS location_id, total_amount
    FROM accepted_zone_records
    WHERE NOT is_late
)
LEFT JOIN unique_zones USING (location_id)
GROUP BY ALL
