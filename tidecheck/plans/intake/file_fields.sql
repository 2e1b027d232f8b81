-- Every field of every pushed file. The header is row 0; an unclosed quote takes the file's rest.
WITH tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10),
            '"(?:[^"]|"")*\z|(?:"(?:[^"]|"")*")?[^,\n]*[,\n]'
        ) AS tokens
        FROM sheet_files
    )
), lined AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)\z', '') AS text,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING
                   AND 1 PRECEDING
           ) AS line_no
    FROM tokens
), kept AS (
    SELECT * FROM lined
    QUALIFY count(*) OVER (PARTITION BY file_id, line_no) > 1
        OR NOT regexp_full_match(text, '[ \t]*')
)
SELECT file_id,
       dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
       (row_number() OVER (PARTITION BY file_id, line_no ORDER BY token_no))::INT AS column_no,
       regexp_full_match(token, '"(?:[^"]|"")*') AS unclosed,
       replace(regexp_extract(text, '^"((?:[^"]|"")*)"', 1), '""', '"')
           || regexp_replace(text, '^"(?:[^"]|"")*"', '') AS field
FROM kept
