-- Each site's runs, with their position and their neighbours.
SELECT *, row_number() OVER runs AS run_no, lag(run_at) OVER runs AS previous_run_at,
       lead(run_at) OVER runs AS next_run_at
FROM (SELECT DISTINCT site_id, run_at FROM finding_log)
WINDOW runs AS (PARTITION BY site_id ORDER BY run_at)
