-- The present cells that fail their declared type.
-- uses: clean_cells, resolve_sheet_schemas, passed_types
SELECT site_id, sheet, row_no, column_name, value, data_type, passes AS well_formed
FROM clean_cells
JOIN resolve_sheet_schemas USING (sheet, column_name)
JOIN passed_types USING (value, data_type)
WHERE NOT passes OR NOT starts_with(lower(value), base_uri)
