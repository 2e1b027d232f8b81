-- Every cell of the rows that are not blank, with its stripped text and its cleaned value.
-- uses: raw_cells
SELECT *, CASE WHEN stripped NOT IN ('', 'nan', 'NA', 'ΝΑ') THEN stripped END AS value
FROM (
    SELECT *,
           regexp_replace(raw, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
               AS stripped
    FROM raw_cells
)
QUALIFY count(value) OVER (PARTITION BY site_id, sheet, row_no) > 0
