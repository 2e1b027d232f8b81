-- uses: type_mismatches
SELECT site_id, sheet, row_no, column_name, value,
       if(well_formed, 'outside base', 'not a uri') AS reason
FROM type_mismatches
WHERE data_type = 'xsd:anyuri'
