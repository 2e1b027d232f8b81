-- The header fields of the readable files, and whether each is the first of its name.
-- uses: file_fields, triage_sheet_files
SELECT file_id, site_id, sheet, column_no, nullif(field, '') AS column_name,
       field <> '' AND column_no = min(column_no) OVER (PARTITION BY file_id, field) AS counts
FROM file_fields JOIN triage_sheet_files USING (file_id)
WHERE row_no = 0 AND status = 'ok'
