SELECT site_id, habitat, row_no, masked,
       CASE WHEN NOT masked THEN COLUMNS(* EXCLUDE (site_id, habitat, row_no, received_at,
       masked)) END
FROM (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM sampling_rows s
        WHERE s.site_id = m.site_id AND s.habitat = m.habitat
          AND coalesce(s.source_mat_id, '') = coalesce(m.source_mat_id, '')
    ) AS masked
    FROM measured_rows m
)
