-- uses: collection_days
SELECT site_id, habitat, row_no, masked,
       CASE WHEN NOT masked THEN COLUMNS(* EXCLUDE (site_id, habitat, row_no, received_at,
       masked)) END
FROM (
    SELECT sampling_rows.*, coalesce(collected >= DATE '2025-04-01', false) AS masked
    FROM sampling_rows LEFT JOIN collection_days USING (site_id, habitat, row_no)
)
