-- uses: split_repairable
WITH newest AS (
    SELECT site_id, run_at::DATE AS run_date, sum(manual)::BIGINT AS reported,
           sum(repairable)::BIGINT AS repaired
    FROM split_repairable
    GROUP BY site_id, run_at
    QUALIFY run_at = max(run_at) OVER (PARTITION BY site_id)
)
SELECT site_id, run_date, repository, assignee, threshold_date, reported, repaired,
       concat(
           format('The check of {} left {} finding(s) for you and repaired {}.',
                  run_date, reported, repaired),
           ' It covers samples collected before ' || threshold_date || '.'
       ) AS message
FROM newest LEFT JOIN site_settings USING (site_id)
