-- uses: site_runs
SELECT site_id, sheet, row_no, column_name, rule_name,
       CASE WHEN count(DISTINCT f.run_at) = 2 THEN 'open'
            WHEN bool_or(f.run_at = r.run_at) THEN 'new' ELSE 'fixed' END AS status,
       r.run_at AS last_run_at, previous_run_at
FROM finding_log f JOIN site_runs r USING (site_id)
WHERE next_run_at IS NULL AND f.run_at IN (r.run_at, previous_run_at)
GROUP BY ALL
