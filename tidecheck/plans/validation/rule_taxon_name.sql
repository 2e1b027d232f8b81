-- uses: clean_sampling, taxon_names_from_pages
SELECT site_id, sheet, row_no, 'scientific_name' AS column_name,
       'tax_id_versus_scientific_name' AS rule_name, scientific_name AS value,
       'scientific name error' AS diagnosis, 'scientific_name should be ' || name
           AS extended_diagnosis
FROM clean_sampling JOIN taxon_names_from_pages USING (tax_id)
WHERE scientific_name <> name
UNION ALL
SELECT site_id, sheet, row_no, if(tax_id IS NULL, 'tax_id', 'scientific_name'),
       'tax_id_versus_scientific_name', NULL, 'incomplete pair', NULL
FROM clean_sampling
WHERE (tax_id IS NULL) <> (scientific_name IS NULL)
