-- uses: name_entries, official_names
SELECT site_id, sheet, row_no, if(entered IS NULL, id_column, name_column) AS column_name,
       id_column AS rule_name, coalesce(entered, lookup_id) AS value, 'orcid error' AS diagnosis,
       if(entered IS NULL, 'no person name was provided for this orcid',
          'orcid ' || lookup_id || ' corresponds to person name ' || name) AS extended_diagnosis
FROM name_entries LEFT JOIN official_names USING (authority, lookup_id)
WHERE authority = 'person' AND lookup_id IS NOT NULL AND (entered IS NULL OR entered <> name)
