-- The cleaned measured rows that are not blank.
-- uses: clean_cells
PIVOT (SELECT * FROM clean_cells WHERE sheet[2] = 'm')
ON column_name IN (
    source_mat_id, biomass, chem_administration, ph, temperature, salinity, oxygen, cell_count
)
USING max(value)
GROUP BY site_id, habitat, sheet, row_no, received_at
