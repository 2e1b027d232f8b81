-- uses: annotated_log
SELECT site_id, run_at, sheet, row_no, column_name, rule_name, diagnosis, value, file_path,
       data_type, nullable
FROM annotated_log
