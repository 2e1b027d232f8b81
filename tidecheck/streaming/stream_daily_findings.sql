SELECT run_at::DATE AS run_date, rule_name, count(*) AS findings,
       count(*) FILTER (has_repair) AS repairable, count(DISTINCT site_id) AS sites
FROM (
    SELECT site_id, run_at, rule_name, bool_or(repair <> '') AS has_repair
    FROM finding_log GROUP BY site_id, run_at, sheet, row_no, column_name, rule_name
)
GROUP BY ALL
