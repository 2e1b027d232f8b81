-- uses: pushed_cells, push_order
WITH filled AS (
    SELECT file_id, row_no, column_name, raw FROM pushed_cells
    WHERE column_name IS NOT NULL AND raw <> ''
), inherited AS (
    SELECT p.file_id, row_no, column_name, raw
    FROM filled f JOIN push_order p ON p.previous_file_id = f.file_id
)
SELECT file_id, previous_file_id, site_id, sheet, row_no, column_name,
       CASE WHEN inherited.raw IS NULL THEN 'added' WHEN filled.raw IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       inherited.raw AS old_value, filled.raw AS new_value
FROM filled FULL JOIN inherited USING (file_id, row_no, column_name) JOIN push_order USING (file_id)
WHERE previous_file_id IS NOT NULL AND inherited.raw IS DISTINCT FROM filled.raw
