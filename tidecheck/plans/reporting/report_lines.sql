-- The findings without a repair, worded for curators.
-- uses: annotated_log
SELECT site_id, run_at, rule_name, diagnosis,
       CASE sheet[1] WHEN 's' THEN 'sediment' WHEN 'w' THEN 'water'
           ELSE 'NULL' END AS logsheet_type,
       CASE sheet[2] WHEN 'm' THEN 'measured' WHEN 'o' THEN 'observatory' WHEN 's' THEN 'sampling'
                     ELSE 'NULL' END AS logsheet_tab,
       column_name, row_no, if(value <> '', value, '<empty>') AS value,
       if(extended_diagnosis <> '', extended_diagnosis, '\') AS extended_diagnosis,
       file_path, data_type,
       CASE nullable WHEN true THEN 'optional' WHEN false THEN 'mandatory' ELSE 'NULL' END
           AS requirement
FROM annotated_log
WHERE coalesce(repair, '') = ''
