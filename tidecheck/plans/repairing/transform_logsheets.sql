-- uses: repaired_cells
SELECT site_id, sheet, row_no, column_name, raw AS value, repaired FROM repaired_cells
WHERE raw <> ''
