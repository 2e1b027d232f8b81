-- uses: person_names_from_responses
WITH RECURSIVE pointers AS (
    SELECT orcid, first(moved_to ORDER BY fetched_at DESC, moved_to DESC) AS moved_to
    FROM person_responses WHERE status = 301 AND moved_to <> '' GROUP BY orcid
), walks AS (
    SELECT orcid, moved_to AS reached, [orcid] AS passed FROM pointers
    UNION ALL
    SELECT w.orcid, p.moved_to, list_append(passed, reached)
    FROM walks w JOIN pointers p ON p.orcid = reached
    WHERE NOT list_contains(passed, reached)
), ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT orcid FROM pointers)
)
SELECT p.orcid,
       CASE WHEN reached IS NULL THEN 'loop' WHEN name IS NULL THEN 'dead end' ELSE 'resolved' END
           AS outcome,
       reached AS final_orcid, len(passed)::INT AS hops, name
FROM pointers p
LEFT JOIN ends USING (orcid)
LEFT JOIN person_names_from_responses n ON n.orcid = reached
