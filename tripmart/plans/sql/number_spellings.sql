-- Every hashed number as the JVM spells it: plain from 0.001 to ten million, else like 5.0E-4.
-- uses: typed_zone_records, typed_gps_records
WITH numbers AS (
    SELECT trip_distance AS x FROM typed_zone_records
    UNION ALL SELECT total_amount FROM typed_zone_records
    UNION ALL SELECT trip_distance FROM typed_gps_records
), parts AS (
    SELECT DISTINCT x::VARCHAR AS plain, x,
        trim(regexp_replace(split_part(x::VARCHAR, 'e', 1), '[-.]', '', 'g'), '0') AS digits
    FROM numbers
)
SELECT plain,
    CASE
        WHEN isnan(x) THEN 'NaN'
        WHEN isinf(x) THEN replace(plain, 'inf', 'Infinity')
        WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN plain
        ELSE if(x < 0, '-', '') || digits[1] || '.' || if(digits[2:] = '', '0', digits[2:])
            || 'E' || split_part(printf('%.14e', x), 'e', 2)::INTEGER
    END AS spelling
FROM parts
