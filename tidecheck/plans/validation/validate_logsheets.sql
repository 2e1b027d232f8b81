-- uses: check_schema, rule_measured_patterns, rule_date_order, rule_community, rule_depth
-- uses: rule_sample_id, rule_taxon_name, rule_person_name, rule_organization_ids
-- uses: rule_environment_terms, sheet_names
SELECT site_id, sheet, row_no, column_name, rule_name, diagnosis, value, extended_diagnosis, repair,
       'logsheets/filtered/' || file_name AS file_path, data_type, nullable
FROM (
    SELECT *, 'schema' AS rule_name FROM check_schema
    UNION ALL BY NAME FROM rule_measured_patterns
    UNION ALL BY NAME FROM rule_date_order
    UNION ALL BY NAME FROM rule_community
    UNION ALL BY NAME FROM rule_depth
    UNION ALL BY NAME FROM rule_sample_id
    UNION ALL BY NAME FROM rule_taxon_name
    UNION ALL BY NAME FROM rule_person_name
    UNION ALL BY NAME FROM rule_organization_ids
    UNION ALL BY NAME FROM rule_environment_terms
)
JOIN sheet_names USING (sheet)
LEFT JOIN resolve_sheet_schemas USING (sheet, column_name)
