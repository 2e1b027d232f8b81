-- uses: pushed_cells, dataset_files, resolve_sheet_schemas
WITH dataset_cells AS (FROM pushed_cells SEMI JOIN dataset_files USING (file_id))
SELECT site_id, sheet, row_no, column_name, value, data_type, nullable
FROM {clean_cells: raw_cells=dataset_cells} LEFT JOIN resolve_sheet_schemas USING (sheet,
column_name)
WHERE column_name IS NOT NULL AND value IS NOT NULL
