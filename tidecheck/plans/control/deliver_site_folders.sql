-- uses: raw_cells, pushed_cells, header_fields, dataset_files, chosen_sheets, sheet_names
WITH table_cells AS (
    FROM raw_cells
    SEMI JOIN chosen_sheets USING (site_id, sheet)
    ANTI JOIN sheet_files USING (site_id)
), table_columns AS (
    SELECT table_name[1] AS tab, column_name, column_index - 4 AS column_no
    FROM duckdb_columns()
    WHERE table_name IN ('measured_rows', 'observatory_rows', 'sampling_rows') AND column_index > 4
), headers AS (
    SELECT site_id, 'files' AS intake, sheet, file_id, column_no, column_name, counts
    FROM header_fields SEMI JOIN dataset_files USING (file_id)
    UNION ALL
    SELECT site_id, 'tables', sheet, NULL, column_no, column_name, true
    FROM chosen_sheets SEMI JOIN table_cells USING (site_id) JOIN table_columns ON tab = sheet[2]
), network_cells AS (
    FROM pushed_cells SEMI JOIN dataset_files USING (file_id) UNION ALL BY NAME FROM table_cells
), kept_cells AS (
    FROM {filtered_cells: raw_cells=network_cells}
), checked_columns AS (
    FROM headers WHERE intake = 'files'
    UNION ALL
    FROM headers SEMI JOIN table_cells USING (site_id, sheet)
), findings AS (
    FROM {validate_logsheets: raw_cells=kept_cells, sheet_columns=checked_columns}
), records AS (
    SELECT site_id, sheet, row_no, bool_and(masked) AS masked
    FROM (
        SELECT site_id, sheet, row_no, masked FROM kept_cells
        UNION ALL
        SELECT site_id, sheet, unnest(range(1, max(row_no))), true FROM kept_cells GROUP BY 1, 2
    )
    GROUP BY ALL
), filtered AS (
    SELECT r.site_id, intake, r.sheet, r.row_no, h.column_no, h.column_name, counts,
           if(masked, '', coalesce(scanned.value, loaded.raw, '')) AS raw
    FROM records r
    JOIN headers h USING (site_id, sheet)
    LEFT JOIN table_cells loaded USING (site_id, sheet, row_no, column_name)
    LEFT JOIN scan_sheet_files scanned USING (file_id, row_no, column_no)
), fields AS (
    SELECT site_id, intake, sheet, unnest(['filtered', 'transformed']) AS folder, 0 AS record_no,
           column_no, column_name AS field
    FROM headers
    UNION ALL
    SELECT site_id, intake, sheet, 'filtered', dense_rank() OVER in_sheet, column_no, raw
    FROM filtered
    WINDOW in_sheet AS (PARTITION BY site_id, sheet ORDER BY row_no)
    UNION ALL
    SELECT site_id, intake, sheet, 'transformed', dense_rank() OVER in_file, column_no,
           coalesce(if(counts, repair, NULL), cleaned.value)
    FROM {clean_cells: raw_cells=filtered} cleaned
    LEFT JOIN (FROM findings WHERE repair IS NOT NULL) USING (site_id, sheet, row_no, column_name)
    WINDOW in_file AS (PARTITION BY site_id, sheet ORDER BY row_no)
), written AS (
    SELECT site_id, intake, 'logsheets/' || folder || '/' || file_name AS file_path, record_no,
           string_agg(coalesce(field, ''), '|' ORDER BY column_no) AS fields
    FROM fields JOIN sheet_names USING (sheet)
    GROUP BY ALL
), pointers AS (
    SELECT site_id, file_path, coalesce(row_no, 0) AS record_no, count(*) AS lines
    FROM findings WHERE repair IS NULL GROUP BY ALL
)
SELECT written.*, coalesce(lines, 0) AS reported
FROM written LEFT JOIN pointers USING (site_id, file_path, record_no)
