-- uses: clean_measured, clean_sampling
SELECT site_id, habitat, m.row_no, source_mat_id,
       CASE WHEN min(s.received_at) IS NULL THEN 'waiting'
            WHEN min(s.received_at) > m.received_at THEN 'sample came later'
            ELSE 'matched' END AS status,
       min(s.received_at) AS sample_received_at
FROM clean_measured m LEFT JOIN clean_sampling s USING (site_id, habitat, source_mat_id)
WHERE source_mat_id IS NOT NULL
GROUP BY site_id, habitat, m.row_no, source_mat_id, m.received_at
