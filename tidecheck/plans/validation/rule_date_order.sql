-- uses: custody_legs
SELECT site_id, sheet, row_no, column_name, leg AS rule_name, value,
       'date order error' AS diagnosis,
       format('{} should be on or after {} ({})', column_name, earlier_column, earlier_value)
           AS extended_diagnosis
FROM custody_legs
WHERE days < 0
