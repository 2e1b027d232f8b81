-- uses: clean_cells
SELECT site_id, sheet, row_no, min(row_no) OVER same AS first_row_no, count(*) OVER same AS copies
FROM (
    SELECT site_id, sheet, row_no, list(value ORDER BY column_name) AS cells
    FROM clean_cells GROUP BY ALL
)
WINDOW same AS (PARTITION BY site_id, sheet, cells)
QUALIFY row_no > first_row_no
