-- uses: triage_sheet_files, pushed_cells, header_fields
WITH newest AS (
    SELECT site_id, sheet, file_id, pushed_at, count(*)
               OVER (PARTITION BY site_id, sheet) AS pushes,
           status = 'ok' AS readable
    FROM triage_sheet_files JOIN sheet_files USING (file_id, site_id)
    WHERE sheet IS NOT NULL
    QUALIFY is_latest
), newest_cells AS (
    FROM pushed_cells SEMI JOIN newest USING (file_id)
), newest_columns AS (
    FROM header_fields SEMI JOIN newest USING (file_id)
), events AS (
    SELECT site_id, sheet, row_no, diagnosis AS event
    FROM {check_schema: raw_cells=newest_cells, sheet_columns=newest_columns}
    UNION ALL
    SELECT DISTINCT site_id, sheet, row_no, 'row' FROM {clean_cells: raw_cells=newest_cells}
)
SELECT site_id, sheet, file_id, pushed_at, pushes, readable,
       if(readable, count(*) FILTER (event = 'row'), NULL) AS checked_rows,
       if(readable, count(*) FILTER (event = 'missing value'), NULL) AS missing_values,
       if(readable, count(*) FILTER (event = 'datatype mismatch'), NULL) AS type_mismatches,
       if(readable, count(*) FILTER (event = 'missing column'), NULL) AS missing_columns
FROM newest LEFT JOIN events USING (site_id, sheet)
GROUP BY site_id, sheet, file_id, pushed_at, pushes, readable
