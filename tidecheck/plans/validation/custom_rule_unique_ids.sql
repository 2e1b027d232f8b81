-- uses: clean_sampling
SELECT site_id, sheet, row_no, 'source_mat_id' AS column_name, 'unique_source_mat_id' AS rule_name,
       source_mat_id AS value, 'repeated sample id' AS diagnosis,
       format('source_mat_id occurs {} times in the network', occurrences) AS extended_diagnosis,
       occurrences
FROM (SELECT *, count(source_mat_id) OVER (PARTITION BY source_mat_id) AS occurrences
FROM clean_sampling)
WHERE occurrences > 1
