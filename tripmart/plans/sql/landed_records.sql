-- The non-blank lines after each header, with their line number and their fields.
-- uses: landed_files
SELECT *, 1 + row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_number,
    [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
        FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM landed_files JOIN trip_file_lines USING (file_name)
QUALIFY trim(line_text, ' ') <> ''
