-- Every cell of the row tables, as loaded. Null is shown as empty.
SELECT site_id, habitat, habitat[1] || tab AS sheet, row_no, received_at, column_name,
       coalesce(raw, '') AS raw
FROM (
    SELECT 'm' AS tab, * FROM measured_rows UNPIVOT INCLUDE NULLS
        (raw FOR column_name IN (COLUMNS(* EXCLUDE (site_id, habitat, row_no, received_at))))
    UNION ALL
    SELECT 'o', * FROM observatory_rows UNPIVOT INCLUDE NULLS
        (raw FOR column_name IN (COLUMNS(* EXCLUDE (site_id, habitat, row_no, received_at))))
    UNION ALL
    SELECT 's', * FROM sampling_rows UNPIVOT INCLUDE NULLS
        (raw FOR column_name IN (COLUMNS(* EXCLUDE (site_id, habitat, row_no, received_at))))
)
