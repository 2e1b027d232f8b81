-- Every logged finding, with its file and its column's declaration.
-- uses: sheet_names, resolve_sheet_schemas
SELECT finding_log.*, 'logsheets/filtered/' || file_name AS file_path, data_type, nullable
FROM finding_log
LEFT JOIN sheet_names USING (sheet)
LEFT JOIN resolve_sheet_schemas USING (sheet, column_name)
