-- The cleaned observatory rows that are not blank.
-- uses: clean_cells
PIVOT (SELECT * FROM clean_cells WHERE sheet[2] = 'o')
ON column_name IN (
    so_id, wa_id, tot_depth_water_col, latitude, longitude, region_uri, contact_name,
    contact_orcid, organization_edmoid, env_broad_biome, env_local
)
USING max(value)
GROUP BY site_id, habitat, sheet, row_no
