-- The lookup rows that have an id, trimmed and assigned to a region.
SELECT try_cast(regexp_extract(locationid, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS location_id,
    trim(z.zone_name, ' ') AS zone_name, trim(z.borough, ' ') AS borough,
    trim(z.service_zone, ' ') AS service_zone,
    ifnull(MAP {
        'Manhattan': 'Manhattan', 'Brooklyn': 'Outer Boroughs', 'Queens': 'Outer Boroughs',
        'Bronx': 'Outer Boroughs', 'Staten Island': 'Outer Boroughs', 'EWR': 'Airports'
    }[trim(z.borough, ' ')], 'Desconocido') AS region_group
FROM zone_lookup z
WHERE locationid IS NOT NULL
