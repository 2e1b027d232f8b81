WITH lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), counted AS (
    SELECT doc_id, place, trim(replace(line, chr(13), ''), ' ') AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), runs AS (
    SELECT doc_id, place, place AS last_place, [content] AS run FROM counted
    UNION ALL
    -- A longer run repeats only if its pairs do, and they cover the blank lines within it.
    SELECT doc_id, place, lead(place) OVER ahead AS last_place, [content, lead(content) OVER ahead]
    FROM counted
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY last_place IS NOT NULL
), later AS (
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS gone FROM later
)
SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM lines LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
