-- uses: clean_cells, resolve_repairs, sheet_names
WITH cells AS (
    SELECT 'm' AS tab, column_name FROM (DESCRIBE measured_rows)
    UNION ALL SELECT 'o', column_name FROM (DESCRIBE observatory_rows)
    UNION ALL SELECT 's', column_name FROM (DESCRIBE sampling_rows)
)
SELECT site_id, sheet, row_no, column_name, repair, value AS old_value,
       CASE WHEN sheet NOT IN (SELECT sheet FROM sheet_names) THEN 'unknown sheet'
            WHEN column_name IN ('site_id', 'habitat', 'row_no', 'received_at')
              OR sheet[2] || column_name NOT IN (SELECT tab || column_name FROM cells)
            THEN 'unknown column'
            WHEN raw IS NULL THEN 'unknown row'
            WHEN value = repair THEN 'unchanged' ELSE 'changed' END AS outcome
FROM resolve_repairs LEFT JOIN clean_cells USING (site_id, sheet, row_no, column_name)
