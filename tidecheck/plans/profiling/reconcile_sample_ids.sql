-- uses: sample_ids
WITH counted AS (
    SELECT site_id, habitat, source_mat_id, count(*) FILTER (sampled) AS samples,
           count(*) FILTER (NOT sampled) AS measurements,
           if(bool_or(sampled), count(*) FILTER (NOT sampled_as_written), 0) AS lost_to_padding
    FROM (
        SELECT *, bool_or(sampled) OVER (PARTITION BY site_id, habitat, raw) AS sampled_as_written
        FROM sample_ids
    )
    GROUP BY ALL
)
SELECT site_id, habitat, source_mat_id,
       CASE WHEN samples = 0 THEN 'orphan' WHEN measurements = 0 THEN 'unmeasured'
            WHEN lost_to_padding > 0 THEN 'padding'
            WHEN samples + measurements > 2 THEN 'repeated' END AS status,
       samples, measurements, lost_to_padding
FROM counted
WHERE status IS NOT NULL
