-- The raw cells of the readable pushes of sheets. Fields that do not count have no column name.
-- uses: scan_sheet_files, header_fields, sheet_names
SELECT file_id, site_id, habitat, sheet, row_no, NULL AS received_at,
       CASE WHEN counts THEN h.column_name END AS column_name, coalesce(value, '') AS raw
FROM scan_sheet_files JOIN header_fields h USING (file_id, column_no) JOIN sheet_names USING (sheet)
