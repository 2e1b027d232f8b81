-- uses: validate_logsheets
SELECT * EXCLUDE (file_path, data_type, nullable) FROM validate_logsheets
WHERE sheet IN ('ss', 'ws') AND row_no IS NOT NULL
