-- uses: clean_cells
SELECT site_id, sheet, row_no, column_name, column_name AS rule_name, value,
       'pattern mismatch' AS diagnosis,
       format('{} should be a list like ''{}''', column_name,
              if(column_name = 'biomass', 'algae 1.5E-3', 'CHEBI:12345 2021-06-08'))
           AS extended_diagnosis
FROM (
    SELECT *, regexp_replace(regexp_replace(value, '[\pZ\t-\r\x1c-\x1f\x85]', ' ', 'g'),
                             '\p{Nd}', '0', 'g') AS plain
    FROM clean_cells
    WHERE sheet[2] = 'm' AND column_name IN ('biomass', 'chem_administration')
)
WHERE NOT CASE column_name
    WHEN 'biomass' THEN regexp_full_match(plain, '.+\s+\d+\.?\d*E?[-|+]?\d*;?\s*')
    ELSE regexp_full_match(plain, '(CHEBI:\d{5}\s+\d{4}-\d{2}-\d{2};?\s*)+') END
