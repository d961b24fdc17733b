-- How often each value occurs in each raw text column. Null is listed even if it never does.
SELECT table_name, column_name, cell, count(file_month) AS n
FROM (
    SELECT 'gps_trips' AS table_name, *
    FROM (FROM gps_trips UNION ALL BY NAME SELECT NULL AS file_month)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month, received_at))))
    UNION ALL
    SELECT 'zone_trips', *
    FROM (FROM zone_trips UNION ALL BY NAME SELECT NULL AS file_month)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month, received_at))))
)
GROUP BY ALL
