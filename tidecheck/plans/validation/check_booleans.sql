-- uses: type_mismatches
SELECT site_id, sheet, row_no, column_name, value FROM type_mismatches
WHERE data_type = 'xsd:boolean'
