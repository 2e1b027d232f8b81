-- The readable pushes of each sheet, with the one before and the number that came after.
-- uses: triage_sheet_files
SELECT file_id, site_id, sheet, pushed_at, lead(file_id) OVER newest_first AS previous_file_id,
       row_number() OVER newest_first - 1 AS age
FROM triage_sheet_files JOIN sheet_files USING (file_id, site_id)
WHERE status = 'ok' AND sheet IS NOT NULL
WINDOW newest_first AS (PARTITION BY site_id, sheet ORDER BY pushed_at DESC, file_id DESC)
