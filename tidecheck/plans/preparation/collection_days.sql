-- The sampling rows whose collection date begins with a real day.
-- uses: clean_cells, typed_values
SELECT site_id, habitat, sheet, row_no, received_at, leading_date AS collected
FROM clean_cells JOIN typed_values USING (value)
WHERE sheet[2] = 's' AND column_name = 'collection_date' AND leading_date IS NOT NULL
