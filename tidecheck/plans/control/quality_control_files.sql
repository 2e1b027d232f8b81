-- uses: pushed_cells, header_fields, dataset_files
WITH dataset_cells AS (
    FROM pushed_cells SEMI JOIN dataset_files USING (file_id)
), dataset_columns AS (
    FROM header_fields SEMI JOIN dataset_files USING (file_id)
), kept_cells AS (
    FROM {filtered_cells: raw_cells=dataset_cells}
), findings AS (
    SELECT *, NULL AS run_at
    FROM {validate_logsheets: raw_cells=kept_cells, sheet_columns=dataset_columns}
)
SELECT * EXCLUDE (run_at) FROM {report_lines: annotated_log=findings}
