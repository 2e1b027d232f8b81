SELECT site_id, habitat, row_number() OVER (PARTITION BY site_id, habitat ORDER BY row_no)
           AS record_no,
       nullif(COLUMNS(* EXCLUDE (site_id, habitat, row_no, received_at)), '')
FROM sampling_rows
