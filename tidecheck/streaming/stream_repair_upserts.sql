-- uses: repaired_cells
WITH cells AS (
    SELECT site_id, habitat, row_no, column_name, nullif(raw, '') AS value,
           (count(*) FILTER (repaired) OVER (PARTITION BY site_id, habitat, row_no))::INT
               AS overwritten
    FROM repaired_cells WHERE sheet[2] = 'm'
)
SELECT * EXCLUDE (overwritten), overwritten AS repaired_cells
FROM (
    PIVOT cells ON column_name IN (
        source_mat_id, biomass, chem_administration, ph, temperature, salinity, oxygen, cell_count
    ) USING max(value)
)
