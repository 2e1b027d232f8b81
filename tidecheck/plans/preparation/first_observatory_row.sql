-- uses: clean_observatory
SELECT site_id, habitat, row_no, count(*) OVER sheet_rows - 1 AS other_rows,
       * EXCLUDE (site_id, habitat, sheet, row_no)
FROM clean_observatory
WINDOW sheet_rows AS (PARTITION BY site_id, habitat)
QUALIFY row_no = min(row_no) OVER sheet_rows
