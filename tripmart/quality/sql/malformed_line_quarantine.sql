-- The lines that repeat their header or differ from it in width.
-- uses: landed_records
SELECT file_name, line_number,
    CASE
        WHEN line_text = header_line THEN 'repeated_header'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        ELSE 'too_many_fields'
    END AS reason,
    len(fields)::INTEGER AS field_count, line_text
FROM landed_records
WHERE line_text = header_line OR len(fields) <> len(names)
