-- uses: file_fields, header_fields
SELECT file_id, row_no, column_no, column_name, nullif(field, '') AS value
FROM (SELECT DISTINCT file_id, row_no FROM file_fields WHERE row_no > 0)
JOIN header_fields USING (file_id)
LEFT JOIN file_fields USING (file_id, row_no, column_no)
