-- uses: chosen_sheets, collection_days
SELECT site_id, date_trunc('month', collected)::DATE AS month_start, count(*) AS samples,
       (sum(count(*)) OVER (PARTITION BY site_id ORDER BY month_start))::BIGINT
           AS released_by_month_end,
       min(received_at) AS waiting_since
FROM collection_days JOIN chosen_sheets USING (site_id, sheet)
WHERE collected >= threshold
GROUP BY site_id, month_start
