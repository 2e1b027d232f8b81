-- uses: authority_answers
WITH names AS (
    SELECT authority, lookup_id, fetched_at, max(name) AS name
    FROM authority_answers WHERE name IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM names
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY authority, lookup_id
        ORDER BY fetched_at)
)
SELECT authority, lookup_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY authority, lookup_id ORDER BY fetched_at) AS valid_to,
       name
FROM changes
