SELECT site_id, sheet, row_no, column_name, repair, run_at, rule_seq,
       count(DISTINCT repair) OVER (PARTITION BY site_id, sheet, row_no, column_name) AS proposals
FROM finding_log
WHERE row_no IS NOT NULL AND repair <> ''
QUALIFY row_number() OVER (
    PARTITION BY site_id, sheet, row_no, column_name ORDER BY run_at DESC, rule_seq DESC,
    repair DESC
) = 1
