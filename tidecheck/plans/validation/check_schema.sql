-- uses: type_mismatches, check_required, sheet_columns
SELECT site_id, sheet, row_no, column_name, 'datatype mismatch' AS diagnosis, value
FROM type_mismatches
UNION ALL
SELECT *, 'missing value', NULL FROM check_required
UNION ALL
SELECT site_id, sheet, NULL, column_name, 'missing column', NULL
FROM (SELECT DISTINCT site_id, sheet FROM sheet_columns)
JOIN resolve_sheet_schemas USING (sheet)
ANTI JOIN sheet_columns USING (site_id, sheet, column_name)
