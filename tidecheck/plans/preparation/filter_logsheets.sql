-- uses: filtered_cells
SELECT site_id, sheet, row_no, masked,
       max(nullif(raw, '')) FILTER (column_name = 'source_mat_id') AS source_mat_id,
       count(nullif(raw, ''))::INT AS filled_cells
FROM filtered_cells
GROUP BY ALL
