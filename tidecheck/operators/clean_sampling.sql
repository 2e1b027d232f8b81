-- The cleaned sampling rows that are not blank.
-- uses: clean_cells
PIVOT (SELECT * FROM clean_cells WHERE sheet[2] = 's')
ON column_name IN (
    source_mat_id, collection_date, samp_start, depth, replicate, comm_samp, size_frac,
    size_frac_up, samp_store_date, ship_date, arr_date_hq, ship_date_seq, arr_date_seq, tax_id,
    scientific_name, sampl_person, sampl_person_orcid, store_person, store_person_orcid,
    other_person, other_person_orcid, env_material, failure, protocol_uri, notes
)
USING max(value)
GROUP BY site_id, habitat, sheet, row_no, received_at
