-- uses: filtered_cells, filter_logsheets
WITH sheets AS (
    SELECT site_id, sheet, count(*) AS rows_read, count(*) FILTER (masked) AS rows_masked
    FROM filter_logsheets GROUP BY ALL
), written AS (
    SELECT site_id, sheet, count(DISTINCT row_no) AS kept
    FROM {clean_cells: raw_cells=filtered_cells} GROUP BY ALL
)
SELECT site_id, sheet, rows_read, rows_masked, coalesce(kept, 0) AS rows_written,
       count(diagnosis) AS findings, count(repair) AS repaired,
       count(diagnosis) FILTER (repair IS NULL) AS reported,
       count(DISTINCT row_no) FILTER (repair IS NULL) AS flagged_rows
FROM sheets
LEFT JOIN written USING (site_id, sheet)
LEFT JOIN {validate_logsheets: raw_cells=filtered_cells} USING (site_id, sheet)
GROUP BY ALL
