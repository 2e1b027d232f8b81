-- uses: plan_site_runs, sheet_names, triage_sheet_files
SELECT site_id, 'invalid threshold' AS reason FROM plan_site_runs WHERE threshold IS NULL
UNION ALL
SELECT site_id, 'no habitat' FROM plan_site_runs WHERE habitat IS NULL
UNION ALL
SELECT DISTINCT site_id, 'no settings' FROM sheet_files ANTI JOIN site_settings USING (site_id)
UNION ALL
SELECT site_id, file_name || ': ' || coalesce(status, 'not delivered')
FROM (SELECT site_id, unnest(string_split(sheets, ',')) AS sheet FROM plan_site_runs)
JOIN sheet_names USING (sheet)
LEFT JOIN (FROM triage_sheet_files WHERE is_latest) USING (site_id, sheet)
WHERE status IS DISTINCT FROM 'ok'
