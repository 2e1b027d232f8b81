-- Each row's pairs of an authority's id and the name entered beside it.
-- uses: clean_sampling, clean_observatory
SELECT site_id, sheet, row_no, 'taxon' AS authority, 'tax_id' AS id_column,
       'scientific_name' AS name_column, tax_id AS lookup_id, scientific_name AS entered
FROM clean_sampling
UNION ALL
SELECT site_id, sheet, row_no, 'person', 'contact_orcid', 'contact_name', contact_orcid,
       contact_name
FROM clean_observatory
UNION ALL
SELECT site_id, sheet, row_no, 'person',
       unnest(['sampl_person_orcid', 'store_person_orcid', 'other_person_orcid']),
       unnest(['sampl_person', 'store_person', 'other_person']),
       unnest([sampl_person_orcid, store_person_orcid, other_person_orcid]),
       unnest([sampl_person, store_person, other_person])
FROM clean_sampling
