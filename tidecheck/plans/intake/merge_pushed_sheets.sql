-- A cell has held its value since a push when as many later pushes hold it as there are.
-- uses: pushed_cells, push_order
WITH unbroken AS (
    SELECT * FROM pushed_cells JOIN push_order USING (file_id, site_id, sheet)
    WHERE column_name IS NOT NULL AND raw <> ''
    QUALIFY age + 1 = row_number() OVER (PARTITION BY site_id, sheet, row_no, column_name, raw
        ORDER BY age)
)
SELECT site_id, sheet, row_no, column_name, raw AS value, arg_max(file_id, age) AS since_file_id,
       arg_max(pushed_at, age) AS since_at
FROM unbroken
GROUP BY ALL
