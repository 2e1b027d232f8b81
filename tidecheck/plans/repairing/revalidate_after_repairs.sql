-- uses: check_schema, repaired_cells
WITH later AS (FROM {check_schema: raw_cells=repaired_cells})
SELECT sheet, column_name, count(earlier.diagnosis) AS findings_before,
       count(later.diagnosis) AS findings_after,
       count(*) FILTER (later.diagnosis IS NULL) AS resolved,
       count(*) FILTER (earlier.diagnosis IS NULL) AS introduced
FROM check_schema earlier
FULL JOIN later USING (site_id, sheet, row_no, column_name)
WHERE row_no IS NOT NULL
GROUP BY ALL
