SELECT unnest(['csv', 'json']) AS stored_as, site_id, run_at, nullif(sheet, '') AS sheet, row_no,
       nullif(COLUMNS(['column_name', 'rule_name']), ''), rule_seq,
       nullif(COLUMNS(['diagnosis', 'value', 'extended_diagnosis', 'repair']), '')
FROM finding_log
