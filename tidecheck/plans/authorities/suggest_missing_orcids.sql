-- uses: name_entries, person_names_from_responses
SELECT site_id, sheet, row_no, id_column AS column_name, entered AS person_name,
       count(orcid) AS candidates, CASE WHEN count(orcid) = 1 THEN max(orcid) END AS repair
FROM name_entries LEFT JOIN person_names_from_responses ON name = entered
WHERE authority = 'person' AND lookup_id IS NULL AND entered IS NOT NULL
GROUP BY ALL
