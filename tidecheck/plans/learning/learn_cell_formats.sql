-- uses: clean_cells
WITH shaped AS (
    SELECT *, regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '\pL+', 'a', 'g') AS shape
    FROM clean_cells WHERE value IS NOT NULL
), shapes AS (
    SELECT sheet, column_name, shape, count(*) AS shape_cells,
           (sum(count(*)) OVER same_column)::BIGINT AS column_cells,
           arg_max(shape, count(*)) OVER same_column AS usual_shape
    FROM shaped
    GROUP BY sheet, column_name, shape
    WINDOW same_column AS (PARTITION BY sheet, column_name)
    QUALIFY max(count(*)) OVER same_column * 2 > column_cells
)
SELECT site_id, sheet, row_no, column_name, value, shape, usual_shape, shape_cells, column_cells
FROM shaped JOIN shapes USING (sheet, column_name, shape)
WHERE shape_cells * 100 < column_cells
