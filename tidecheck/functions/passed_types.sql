-- Each distinct cleaned value and tested type, and whether the value passes.
-- uses: typed_values
UNPIVOT (
    SELECT value,
           number IS NOT NULL AS "xsd:float",
           number IS NOT NULL AS "xsd:double",
           is_integer AS "xsd:integer",
           truth IS NOT NULL AS "xsd:boolean",
           day IS NOT NULL AS "xsd:date",
           is_datetime AS "xsd:datetime",
           is_uri AS "xsd:anyuri",
           NOT contains(value, ',') AS "xsd:list",
           bounds IS NOT NULL AS "range"
    FROM typed_values
) ON COLUMNS(* EXCLUDE (value)) INTO NAME data_type VALUE passes
