-- Each file's declared layout against the one that its name selects.
-- uses: landed_files, landed_records
SELECT file_name, header_layout, name_layout, len(names)::INTEGER AS header_fields,
    (name_layout <> header_layout) IS TRUE AS mismatch,
    (SELECT count(*) FROM landed_records r
     WHERE r.file_name = f.file_name AND r.name_layout <> r.header_layout) AS records_at_risk
FROM landed_files f
