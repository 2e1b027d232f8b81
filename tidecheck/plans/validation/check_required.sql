-- uses: clean_cells, resolve_sheet_schemas
SELECT site_id, sheet, row_no, column_name
FROM clean_cells JOIN resolve_sheet_schemas USING (sheet, column_name)
WHERE value IS NULL AND NOT nullable
