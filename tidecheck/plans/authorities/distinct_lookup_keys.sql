-- uses: name_entries
SELECT authority, lookup_id, count(*) AS uses, count(DISTINCT site_id) AS sites
FROM name_entries
WHERE lookup_id IS NOT NULL AND entered IS NOT NULL
GROUP BY ALL
