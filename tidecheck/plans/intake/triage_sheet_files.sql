-- uses: file_fields, sheet_names
WITH widths AS (
    SELECT file_id, row_no, count(*) AS fields, bool_or(unclosed) AS unclosed,
           first(count(*)) OVER (PARTITION BY file_id ORDER BY row_no) AS width
    FROM file_fields GROUP BY file_id, row_no
), judged AS (
    SELECT file_id, max(width)::INT AS width, max(row_no) AS last_row,
           count(*) FILTER (fields < width) AS short,
           CASE WHEN bool_or(unclosed) THEN 'open quote'
                WHEN bool_or(fields > width) THEN 'surplus fields' ELSE 'ok' END AS verdict
    FROM widths GROUP BY file_id
)
SELECT file_id, site_id, sheet, coalesce(verdict, 'no header') AS status,
       row_number() OVER (PARTITION BY site_id, file_name ORDER BY pushed_at DESC, file_id DESC) = 1
           AS is_latest,
       CASE verdict WHEN 'ok' THEN width END AS header_fields,
       CASE verdict WHEN 'ok' THEN last_row END AS records,
       CASE verdict WHEN 'ok' THEN short END AS short_records
FROM sheet_files LEFT JOIN judged USING (file_id) LEFT JOIN sheet_names USING (file_name)
