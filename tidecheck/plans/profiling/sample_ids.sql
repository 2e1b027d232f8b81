-- The present sample ids of the sampling and measured rows.
-- uses: clean_cells
SELECT site_id, habitat, sheet[2] = 's' AS sampled, raw, value AS source_mat_id
FROM clean_cells
WHERE column_name = 'source_mat_id' AND value IS NOT NULL
