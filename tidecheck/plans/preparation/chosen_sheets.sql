-- The sheets of the accepted sites.
-- uses: plan_site_runs
SELECT site_id, threshold, unnest(string_split(sheets, ',')) AS sheet
FROM plan_site_runs
WHERE status = 'accepted'
