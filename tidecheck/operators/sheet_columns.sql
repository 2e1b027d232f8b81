-- The columns that each site's sheets have.
-- uses: raw_cells
SELECT DISTINCT site_id, sheet, column_name FROM raw_cells
