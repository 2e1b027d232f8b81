-- uses: clean_sampling, first_observatory_row
SELECT site_id, sheet, s.row_no, 'depth' AS column_name, 'depth' AS rule_name, depth AS value,
       'illegal depth' AS diagnosis,
       concat('depth must be less than or equal to tot_depth_water_col (', tot_depth_water_col, ')')
           AS extended_diagnosis
FROM clean_sampling s JOIN first_observatory_row USING (site_id, habitat)
WHERE depth > coalesce(tot_depth_water_col, '')
