-- uses: clean_cells, typed_values
WITH cells AS (
    SELECT site_id, habitat, row_no, column_name, value IS NOT NULL AS present, day
    FROM clean_cells LEFT JOIN typed_values USING (value) WHERE sheet[2] = 's'
), verdicts AS (
    SELECT habitat, a.column_name AS column_a, b.column_name AS column_b,
           b.present AS requires, a.day >= b.day AS "after"
    FROM cells a JOIN cells b USING (site_id, habitat, row_no)
    WHERE a.present AND a.column_name <> b.column_name
)
SELECT habitat, kind, column_a, column_b, count(*) AS support, count(*) FILTER (verdict) AS holds,
       holds / support AS confidence
FROM (UNPIVOT verdicts ON requires, "after" INTO NAME kind VALUE verdict)
GROUP BY habitat, kind, column_a, column_b
HAVING support >= 20 AND holds * 20 >= support * 19
