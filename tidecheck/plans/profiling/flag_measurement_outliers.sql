-- uses: clean_cells, typed_values
WITH centred AS (
    SELECT *, median(number) OVER same_column AS site_median
    FROM clean_cells JOIN typed_values USING (value)
    WHERE sheet[2] = 'm' AND column_name IN ('ph', 'temperature', 'salinity', 'oxygen')
      AND isfinite(number)
    WINDOW same_column AS (PARTITION BY site_id, sheet, column_name)
    QUALIFY count(*) OVER same_column >= 10
), spread AS (
    SELECT *, median(abs(number - site_median))
               OVER (PARTITION BY site_id, sheet, column_name) AS mad
    FROM centred
)
SELECT site_id, sheet, row_no, column_name, value, site_median, mad,
       0.6745 * (number - site_median) / mad AS score
FROM spread
WHERE mad > 0 AND abs(score) > 3.5
