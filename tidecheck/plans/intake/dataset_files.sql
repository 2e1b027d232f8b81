-- The latest files of the sites whose chosen sheets are all there and readable.
-- uses: chosen_sheets, triage_sheet_files
SELECT file_id
FROM chosen_sheets LEFT JOIN (FROM triage_sheet_files WHERE is_latest) USING (site_id, sheet)
QUALIFY bool_and(status IS NOT DISTINCT FROM 'ok') OVER (PARTITION BY site_id)
