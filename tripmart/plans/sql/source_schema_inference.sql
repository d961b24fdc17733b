-- The narrowest type that holds all values of each header field.
-- uses: landed_files, landed_records
WITH headings AS (
    SELECT file_name, generate_subscripts(names, 1)::INTEGER AS field_no,
        unnest(names) AS column_name
    FROM landed_files
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INTEGER AS field_no,
        regexp_replace(unnest(fields), '^\s+|\s+$', '', 'g') AS cell
    FROM landed_records
)
SELECT file_name, field_no, column_name,
    CASE
        WHEN bool_and(cell SIMILAR TO '[+-]?\d+' AND try_cast(cell AS INTEGER) NOTNULL) THEN 'int'
        WHEN bool_and(cell SIMILAR TO '[+-]?\d+' AND try_cast(cell AS BIGINT) NOTNULL) THEN 'bigint'
        WHEN bool_and(cell SIMILAR TO '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity|NaN)')
            THEN 'double'
        WHEN bool_and(try_strptime(cell, '%Y-%m-%d %H:%M:%S') NOTNULL) FILTER (cell NOTNULL)
            THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM headings LEFT JOIN (FROM cells WHERE cell NOTNULL) USING (file_name, field_no)
GROUP BY file_name, field_no, column_name
