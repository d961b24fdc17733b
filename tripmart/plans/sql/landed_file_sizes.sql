-- The manifest of the landing folder, except for the compressed sizes.
-- uses: landed_files
SELECT file_name, modified_at, 'trips_' || name_layout AS target_table,
    (strlen(any_value(header_line)) + 1 + ifnull(sum(strlen(line_text) + 1), 0))::BIGINT
        AS text_bytes,
    count(*) FILTER (trim(line_text, ' ') <> '') AS record_count
FROM landed_files LEFT JOIN trip_file_lines USING (file_name)
GROUP BY ALL
