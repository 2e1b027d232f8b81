-- uses: clean_cells, passed_types, resolve_sheet_schemas
WITH tested AS (
    SELECT sheet, column_name, data_type AS inferred_type, count(*) AS present,
           count(*) FILTER (passes) AS passing,
           list_position(['xsd:boolean', 'xsd:integer', 'xsd:double', 'xsd:date', 'xsd:datetime',
                          'range', 'xsd:anyuri', 'xsd:string'], data_type) AS preference
    FROM clean_cells
    JOIN (FROM passed_types UNION SELECT value, 'xsd:string', true FROM passed_types) USING (value)
    GROUP BY sheet, column_name, data_type
)
SELECT sheet, column_name, present, inferred_type, passing, data_type AS declared_type
FROM tested LEFT JOIN resolve_sheet_schemas USING (sheet, column_name)
WHERE passing * 10 >= present * 9
QUALIFY preference = min(preference) OVER (PARTITION BY sheet, column_name)
