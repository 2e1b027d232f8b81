WITH chosen AS (
    SELECT site_id,
           CASE WHEN water_logsheet_url <> '' AND sediment_logsheet_url <> '' THEN 'all'
                WHEN water_logsheet_url <> '' THEN 'water'
                WHEN sediment_logsheet_url <> '' THEN 'sediment' END AS habitat,
           CASE WHEN regexp_full_match(threshold_date, '\d{4}-\d\d-\d\d')
               AND threshold_date >= '0001'
                THEN try_cast(threshold_date AS DATE) END AS threshold
    FROM site_settings
)
SELECT site_id,
       CASE WHEN threshold IS NULL THEN 'invalid threshold'
            WHEN habitat IS NULL THEN 'no habitat' ELSE 'accepted' END AS status,
       habitat, threshold,
       CASE habitat WHEN 'all' THEN 'sm,so,ss,wm,wo,ws' WHEN 'sediment' THEN 'sm,so,ss'
                    WHEN 'water' THEN 'wm,wo,ws' END AS sheets
FROM chosen
