-- Each distinct cleaned value, read as every type; null where it is not of that type.
-- uses: clean_cells
WITH texts AS (
    SELECT DISTINCT value FROM clean_cells WHERE value IS NOT NULL
), sides AS (
    SELECT value,
           list_transform(string_split(value, '-'), lambda side: regexp_replace(
               side, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS sides
    FROM texts
), parsed AS (
    SELECT value,
           list_transform([value] || sides, lambda text: CASE
               WHEN regexp_full_match(text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN try_cast(text AS DOUBLE) END) AS numbers,
           CASE WHEN regexp_matches(value, '^\d{4}-\d\d-\d\d') AND value[:4] <> '0000'
                THEN try_cast(value[:10] AS DATE) END AS leading_date
    FROM sides
)
SELECT value,
       numbers[1] AS number,
       regexp_full_match(value, '[+-]?\d+') AS is_integer,
       CASE WHEN regexp_full_match(value, '[Tt][Rr][Uu][Ee]|1') THEN true
            WHEN regexp_full_match(value, '[Ff][Aa][Ll][Ss][Ee]|0') THEN false END AS truth,
       leading_date,
       CASE WHEN length(value) = 10 THEN leading_date END AS day,
       leading_date IS NOT NULL AND regexp_full_match(
           value[11:], 'T([01]\d|2[0-3]):[0-5]\d(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)?') AS is_datetime,
       CASE WHEN len(numbers) = 3 AND numbers[2] < numbers[3] THEN numbers[2:] END AS bounds,
       regexp_full_match(value, '[A-Za-z][A-Za-z0-9+.-]*:[^\pZ\t-\r\x1c-\x1f\x85]+') AS is_uri
FROM parsed
