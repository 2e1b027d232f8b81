-- uses: clean_sampling, clean_measured, first_observatory_row, rule_sample_id, typed_values
WITH targets AS (
    SELECT site_id, habitat, sheet, s.row_no, source_mat_id AS old_id,
           CASE WHEN regexp_full_match(replicate, '[1-9][0-9]*') AND collected.day IS NOT NULL
                    AND if(sheet = 'ss', comm_samp IN ('micro', 'meio', 'macro', 'blank'),
                           filtered.number IS NOT NULL)
                THEN 'SAMPLE_' || replace(if(sheet = 'ss', so_id, wa_id), ' ', '_')
                    || '_' || replace(collection_date[3:], '-', '') || '_'
                    || if(sheet = 'ss', comm_samp, regexp_replace(size_frac_up, '\.0$', '') || 'um')
                    || '_' || replicate
           END AS target
    FROM clean_sampling s
    LEFT JOIN first_observatory_row USING (site_id, habitat)
    LEFT JOIN typed_values collected ON collected.value = collection_date
    LEFT JOIN typed_values filtered ON filtered.value = size_frac_up
), judged AS (
    SELECT *, CASE
        WHEN target IS NULL THEN 'no target'
        WHEN EXISTS (
            FROM targets other
            WHERE other.site_id = own.site_id AND other.sheet = own.sheet
                AND other.old_id = own.old_id AND other.target IS DISTINCT FROM own.target
        ) THEN 'shared'
        WHEN EXISTS (
            FROM targets other
            WHERE other.site_id = own.site_id AND other.sheet = own.sheet
                AND own.target IN (other.old_id, other.target)
                AND other.old_id IS DISTINCT FROM own.old_id
        ) THEN 'taken'
        ELSE 'corrected' END AS status
    FROM targets own SEMI JOIN rule_sample_id USING (site_id, sheet, row_no)
)
SELECT site_id, sheet, row_no, status, old_id, if(status = 'corrected', target, NULL) AS new_id
FROM judged
UNION
SELECT m.site_id, m.sheet, m.row_no, 'moved', old_id, target
FROM clean_measured m
JOIN judged j ON j.site_id = m.site_id AND j.habitat = m.habitat AND old_id = source_mat_id
WHERE status = 'corrected'
