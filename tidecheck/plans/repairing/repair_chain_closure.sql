WITH RECURSIVE replacements AS (
    SELECT column_name, value,
           first(repair ORDER BY run_at DESC, rule_seq DESC, repair DESC) AS next_value
    FROM finding_log WHERE value <> '' AND repair <> '' AND value <> repair GROUP BY ALL
), walks AS (
    SELECT column_name, value, next_value AS reached, [value] AS passed FROM replacements
    UNION ALL
    SELECT w.column_name, w.value, r.next_value, list_append(passed, reached)
    FROM walks w JOIN replacements r ON r.column_name = w.column_name AND r.value = reached
    WHERE NOT list_contains(passed, reached)
), ends AS (
    SELECT * FROM walks w
    ANTI JOIN replacements r ON r.column_name = w.column_name AND r.value = reached
)
SELECT column_name, value, next_value, reached AS final_value, len(passed)::INT AS hops,
       reached IS NULL AS loops
FROM replacements LEFT JOIN ends USING (column_name, value)
