-- The present cells of the columns that are to hold URIs, each with its stripped items.
-- uses: clean_cells
SELECT site_id, sheet, row_no, column_name, column_name AS rule_name, value,
       regexp_split_to_array(value, '[\pZ\t-\r\x1c-\x1f\x85]*;[\pZ\t-\r\x1c-\x1f\x85]*') AS items
FROM clean_cells
WHERE value IS NOT NULL AND sheet[2] || '.' || column_name IN (
    'o.organization_edmoid', 'o.env_broad_biome', 'o.env_local', 's.env_material'
)
