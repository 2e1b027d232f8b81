-- uses: clean_cells, validate_logsheets
WITH open_ones AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, column_name) AS in_column
    FROM validate_logsheets WHERE repair IS NULL AND row_no IS NOT NULL
), checked AS (
    SELECT site_id, count(DISTINCT (sheet, row_no)) AS checked_rows FROM clean_cells
    GROUP BY site_id
), scored AS (
    SELECT site_id, checked_rows, count(DISTINCT sheet || row_no) AS flagged_rows,
           count(row_no) AS open_findings,
           (1000 * (checked_rows - flagged_rows) // checked_rows)::INT AS clean_permille,
           first(column_name ORDER BY in_column DESC, column_name) AS worst_column
    FROM checked LEFT JOIN open_ones USING (site_id)
    GROUP BY site_id, checked_rows
)
SELECT * EXCLUDE (worst_column), rank() OVER (ORDER BY clean_permille DESC) AS site_rank,
       worst_column
FROM scored
