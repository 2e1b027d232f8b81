-- Every cell of the non-blank rows, with its winning repair written in as the new raw text.
-- uses: clean_cells, resolve_repairs
SELECT site_id, habitat, sheet, row_no, received_at, column_name,
       coalesce(repair, value, '') AS raw,
       repair IS NOT NULL AS repaired
FROM clean_cells LEFT JOIN resolve_repairs USING (site_id, sheet, row_no, column_name)
