-- Runs of consecutive editions: along one, edition number and count of equal rows rise together.
WITH calendar AS (
    SELECT edition_date, row_number() OVER (ORDER BY edition_date) AS edition
    FROM zone_lookup_editions GROUP BY 1
), listed AS (
    SELECT DISTINCT ON (location_id, edition) edition, edition_date,
        try_cast(regexp_extract(locationid, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS location_id,
        trim(z.zone_name, ' ') AS name, trim(z.borough, ' ') AS area,
        trim(z.service_zone, ' ') AS service
    FROM zone_lookup_editions z JOIN calendar USING (edition_date)
    WHERE location_id IS NOT NULL
    ORDER BY location_id, edition, name, area, service
), runs AS (
    SELECT location_id, name, area, service, min(edition_date) AS valid_from,
        max(edition) + 1 AS edition
    FROM (
        SELECT *, edition - row_number() OVER (
            PARTITION BY location_id, name, area, service ORDER BY edition) AS run
        FROM listed
    )
    GROUP BY location_id, name, area, service, run
)
SELECT location_id,
    row_number() OVER (PARTITION BY location_id ORDER BY valid_from)::INTEGER AS version_no,
    name AS zone_name, area AS borough, service AS service_zone,
    CASE
        WHEN area = 'Manhattan' THEN area
        WHEN area IN ('Brooklyn', 'Queens', 'Bronx', 'Staten Island') THEN 'Outer Boroughs'
        WHEN area = 'EWR' THEN 'Airports'
        ELSE 'Desconocido'
    END AS region_group,
    valid_from, edition_date AS valid_to, valid_to IS NULL AS is_current
FROM runs LEFT JOIN calendar USING (edition)
