-- uses: clean_cells, validate_logsheets
WITH judged AS (
    SELECT site_id, habitat, sheet, row_no, c.value AS source_mat_id,
           string_agg(DISTINCT f.column_name, ',' ORDER BY f.column_name) AS failed_columns
    FROM clean_cells c
    LEFT JOIN (FROM validate_logsheets WHERE repair IS NULL) f USING (site_id, sheet, row_no)
    WHERE c.column_name = 'source_mat_id'
    GROUP BY ALL
)
SELECT site_id, sheet, row_no, source_mat_id,
       CASE WHEN failed_columns IS NOT NULL THEN 'flagged'
            WHEN sheet[2] = 'm' AND EXISTS (
                SELECT 1 FROM judged s
                WHERE s.site_id = j.site_id AND s.habitat = j.habitat AND s.sheet[2] = 's'
                  AND s.source_mat_id = j.source_mat_id AND s.failed_columns IS NOT NULL
            ) THEN 'sample flagged'
            ELSE 'released' END AS status,
       failed_columns
FROM judged j
