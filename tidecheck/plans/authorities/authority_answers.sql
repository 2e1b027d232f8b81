-- Every stored answer, with the name in it or null.
WITH titles AS (
    SELECT *, regexp_extract(html, '(?is)<title(?:\s[^>]*)?>(.*?)</title(?:\s[^>]*)?>', 1) AS title
    FROM taxon_pages
), records AS (
    SELECT *, (CASE WHEN status = 200 AND json_valid(body) THEN body END) -> '$.person.name'
               AS parts
    FROM person_responses
)
SELECT 'taxon' AS authority, tax_id AS lookup_id, fetched_at,
       nullif(regexp_extract(
           title.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                .replace('&#39;', '''').replace('&amp;', '&'),
           '(?s)\((.*)\)', 1
       ), '') AS name
FROM titles
UNION ALL
SELECT 'person', orcid, fetched_at,
       CASE WHEN json_type(parts, '/given-names/value') = 'VARCHAR'
             AND json_type(parts, '/family-name/value') = 'VARCHAR'
            THEN (parts ->> '/given-names/value') || ' ' || (parts ->> '/family-name/value') END
FROM records
