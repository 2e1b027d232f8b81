-- uses: load_schema_catalog, sheet_names
SELECT sheet, logsheet_column_title AS column_name, data_type_out AS data_type,
       (requirement IS NOT DISTINCT FROM 'optional') OR (sheet = 'wm' AND column_name = 'ph')
           AS nullable,
       CASE WHEN data_type_out = 'xsd:anyuri' THEN base_uri END AS base_uri
FROM load_schema_catalog
JOIN sheet_names ON contains(logsheet_type, habitat[1]) AND contains(logsheet_tab, tab)
WHERE logsheet_column_title IS NOT NULL
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY sheet, logsheet_column_title)
