-- uses: clean_sampling, first_observatory_row
WITH spelt AS (
    SELECT site_id, sheet, s.row_no, source_mat_id,
           CASE WHEN o.row_no IS NOT NULL THEN concat(
               'SAMPLE_', replace(if(sheet = 'ss', so_id, wa_id), ' ', '_'),
               '_', replace(collection_date[3:10], '-', ''),
               '_', if(sheet = 'ss', comm_samp,
               concat(regexp_replace(size_frac_up, '\.0$', ''), 'um')),
               '_', replicate
           ) END AS expected
    FROM clean_sampling s LEFT JOIN first_observatory_row o USING (site_id, habitat)
)
SELECT site_id, sheet, row_no, 'source_mat_id' AS column_name, 'source_mat_id' AS rule_name,
       source_mat_id AS value, 'source_mat_id error' AS diagnosis,
       if(source_mat_id IS NULL, 'source_mat_id is missing',
          'source_mat_id should match ^' || expected || '$') AS extended_diagnosis
FROM spelt
WHERE source_mat_id IS NULL OR source_mat_id <> expected
