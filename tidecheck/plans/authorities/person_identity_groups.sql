-- uses: name_entries
WITH RECURSIVE carried AS (
    SELECT DISTINCT lookup_id AS id, entered FROM name_entries
    WHERE authority = 'person' AND lookup_id IS NOT NULL AND entered IS NOT NULL
), reach AS (
    SELECT id AS orcid, id FROM carried
    UNION
    SELECT orcid, namesake.id
    FROM reach JOIN carried own USING (id) JOIN carried namesake ON namesake.entered = own.entered
)
SELECT orcid, min(id) AS group_id, count(DISTINCT id) AS group_ids,
       count(DISTINCT entered) AS group_names
FROM reach JOIN carried USING (id)
GROUP BY orcid
