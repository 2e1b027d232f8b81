-- Each id's name from its latest usable answer.
-- uses: authority_answers
SELECT * FROM authority_answers
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY authority, lookup_id ORDER BY fetched_at DESC,
name DESC) = 1
