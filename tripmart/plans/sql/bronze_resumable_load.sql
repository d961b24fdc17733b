-- The trip files with the run that loads them, when the first run takes place at New Year 2018.
-- uses: landed_files, landed_records
SELECT f.file_name, 'trips_' || f.name_layout AS table_name,
    if(f.modified_at < DATE '2018-01-01', 1, 2) AS load_run, count(r.line_id) AS row_count
FROM landed_files f LEFT JOIN landed_records r USING (file_name)
WHERE f.name_layout IS NOT NULL
GROUP BY ALL
