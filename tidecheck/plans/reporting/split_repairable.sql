SELECT site_id, run_at, rule_name, count(nullif(repair, '')) AS repairable,
       count(*) - count(nullif(repair, '')) AS manual
FROM finding_log
GROUP BY ALL
