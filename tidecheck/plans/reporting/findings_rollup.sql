-- uses: validate_logsheets
SELECT (3 - bit_count(grouping(sheet, column_name, rule_name)))::INT AS detail,
       sheet, column_name, rule_name, count(*) AS findings, count(repair) AS repairable,
       count(DISTINCT site_id) AS sites,
       count(DISTINCT (site_id, sheet, row_no)) FILTER (row_no IS NOT NULL) AS flagged_rows
FROM validate_logsheets
GROUP BY ROLLUP (sheet, column_name, rule_name)
HAVING count(*) > 0
