-- uses: list_items
SELECT * EXCLUDE (items, accessions), 'envo term error' AS diagnosis,
       'envo term should be a list of URIs' AS extended_diagnosis,
       CASE WHEN NOT list_contains(accessions, '') THEN array_to_string(
           ['http://purl.obolibrary.org/obo/ENVO_' || digits FOR digits IN accessions], ';'
       ) END AS repair
FROM (
    SELECT *, [regexp_extract(item, '\[ENVO[:_](\d+)\]$', 1) FOR item IN items] AS accessions
    FROM list_items
    WHERE column_name <> 'organization_edmoid'
)
