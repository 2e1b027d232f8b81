-- uses: report_lines
SELECT * EXCLUDE (rule_name) FROM report_lines
