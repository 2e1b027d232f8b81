-- uses: header_fields, resolve_sheet_schemas
SELECT file_id, site_id, sheet, column_name, 'undeclared column' AS problem, column_no
FROM header_fields ANTI JOIN resolve_sheet_schemas USING (sheet, column_name)
WHERE counts AND sheet IS NOT NULL
UNION ALL
SELECT file_id, site_id, sheet, column_name, 'repeated column', min(column_no)
FROM header_fields
WHERE sheet IS NOT NULL
GROUP BY file_id, site_id, sheet, column_name
HAVING count(column_name) > 1
UNION ALL
SELECT file_id, site_id, sheet, column_name, 'missing column', NULL
FROM triage_sheet_files
JOIN resolve_sheet_schemas USING (sheet)
ANTI JOIN header_fields USING (file_id, column_name)
WHERE status = 'ok'
