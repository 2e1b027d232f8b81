-- uses: clean_cells
SELECT site_id, sheet, row_no, column_name, column_name AS rule_name, value,
       'unknown term' AS diagnosis,
       'comm_samp should be one of micro, meio, macro, blank' AS extended_diagnosis
FROM clean_cells
WHERE sheet = 'ss' AND column_name = 'comm_samp'
    AND value NOT IN ('micro', 'meio', 'macro', 'blank')
