WITH stripped AS (
    SELECT entry_no, nullif(regexp_replace(
        COLUMNS(* EXCLUDE (entry_no)), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '',
        'g'
    ), '')
    FROM schema_catalog
), folded AS (
    SELECT entry_no, lower(logsheet_type) AS logsheet_type, lower(logsheet_tab) AS logsheet_tab,
           logsheet_column_title,
           regexp_replace(lower(data_type_out), '^xd:float$', 'xsd:float') AS data_type_out,
           lower(requirement) AS requirement, lower(base_uri) AS base_uri
    FROM stripped
)
SELECT *, regexp_full_match(
    coalesce(data_type_out, ''),
    'xsd:(string|float|double|integer|boolean|date|datetime|anyuri|list)|range'
) AS known_type
FROM folded
