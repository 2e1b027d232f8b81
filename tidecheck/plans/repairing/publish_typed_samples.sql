-- uses: clean_sampling, clean_measured, first_observatory_row, rule_environment_terms, typed_values
WITH samples AS (
    SELECT * FROM clean_sampling WHERE source_mat_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY site_id, habitat, source_mat_id)
), readings AS (
    SELECT *, count(*) OVER same_sample AS measurements FROM clean_measured
    WINDOW same_sample AS (PARTITION BY site_id, habitat, source_mat_id)
    QUALIFY row_no = max(row_no) OVER same_sample
)
SELECT site_id, habitat, source_mat_id,
       (SELECT day FROM typed_values WHERE value = s.collection_date) AS collection_date,
       (SELECT number FROM typed_values WHERE value = s.depth) AS depth,
       (SELECT truth FROM typed_values WHERE value = s.failure) AS failure,
       (SELECT bounds[1] FROM typed_values WHERE value = s.size_frac) AS size_low,
       (SELECT bounds[2] FROM typed_values WHERE value = s.size_frac) AS size_high,
       repair AS env_material_uris,
       (SELECT number FROM typed_values WHERE value = o.latitude) AS latitude,
       (SELECT number FROM typed_values WHERE value = o.longitude) AS longitude,
       coalesce(measurements, 0) AS measurements,
       (SELECT number FROM typed_values WHERE value = r.ph) AS ph,
       (SELECT number FROM typed_values WHERE value = r.temperature) AS temperature,
       (SELECT number FROM typed_values WHERE value = r.salinity) AS salinity,
       (SELECT number FROM typed_values WHERE value = r.oxygen) AS oxygen
FROM samples s
LEFT JOIN rule_environment_terms USING (site_id, sheet, row_no)
LEFT JOIN readings r USING (site_id, habitat, source_mat_id)
LEFT JOIN first_observatory_row o USING (site_id, habitat)
