-- uses: raw_cells, validate_logsheets
WITH early_cells AS (
    SELECT * FROM raw_cells WHERE received_at < TIMESTAMP '2025-10-01'
), changed AS (
    SELECT site_id, count(DISTINCT (sheet, row_no)) AS new_rows
    FROM raw_cells WHERE received_at >= TIMESTAMP '2025-10-01' GROUP BY site_id
), issues AS (
    SELECT site_id, bool_or(early) AS found_before, bool_or(NOT early) AS found_after
    FROM (
        SELECT *, true AS early FROM {validate_logsheets: raw_cells=early_cells}
        UNION ALL
        SELECT *, false FROM validate_logsheets
    )
    GROUP BY site_id, sheet, row_no, column_name, rule_name
)
SELECT site_id, new_rows,
       count(*) FILTER (found_before) AS findings_before,
       count(*) FILTER (found_after) AS findings_after,
       count(*) FILTER (NOT found_before) AS added,
       count(*) FILTER (NOT found_after) AS removed
FROM changed LEFT JOIN issues USING (site_id)
GROUP BY ALL
