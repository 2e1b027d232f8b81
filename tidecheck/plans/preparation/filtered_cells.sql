-- The raw cells of the chosen sheets, emptied in masked rows.
-- uses: raw_cells, chosen_sheets, collection_days
WITH dated AS (
    SELECT site_id, sheet, row_no,
           coalesce(max(raw) FILTER (column_name = 'source_mat_id'), '') AS id,
           coalesce(bool_or(collected >= threshold), false) AS too_recent
    FROM raw_cells
    JOIN chosen_sheets USING (site_id, sheet)
    LEFT JOIN collection_days USING (site_id, sheet, row_no)
    GROUP BY ALL
), parents AS (
    SELECT DISTINCT site_id, sheet[1] || 'm' AS sheet, if(too_recent, '', id) AS id, true AS known
    FROM dated WHERE sheet[2] = 's'
), judged AS (
    SELECT site_id, sheet, row_no, too_recent OR (sheet[2] = 'm' AND known IS NULL) AS masked
    FROM dated LEFT JOIN parents USING (site_id, sheet, id)
)
SELECT * REPLACE (if(masked, '', raw) AS raw)
FROM raw_cells JOIN judged USING (site_id, sheet, row_no)
