-- The edges of all well-formed zone outlines.
SELECT outline_id, zone_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
FROM (
    SELECT *, try_cast(regexp_extract(locationid, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS zone_id
    FROM zone_outlines
)
WHERE zone_id NOTNULL AND len(ring) >= 3
    AND len([c FOR c IN ring IF isfinite(c.lon) AND isfinite(c.lat)]) = len(ring)
