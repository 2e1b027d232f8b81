-- uses: site_runs
WITH occurrences AS (
    SELECT *, run_no - dense_rank() OVER (
        PARTITION BY site_id, sheet, row_no, column_name, rule_name ORDER BY run_no
    ) AS runs_missed
    FROM finding_log JOIN site_runs USING (site_id, run_at)
)
SELECT site_id, sheet, row_no, column_name, rule_name,
       (row_number() OVER (
           PARTITION BY site_id, sheet, row_no, column_name, rule_name ORDER BY runs_missed
       ))::INT AS episode,
       min(run_at) AS opened_at, last(next_run_at ORDER BY run_at) AS closed_at,
       count(DISTINCT run_at) AS runs_open
FROM occurrences
GROUP BY site_id, sheet, row_no, column_name, rule_name, runs_missed
