-- uses: clean_sampling, first_observatory_row, typed_values
SELECT site_id, sheet, s.row_no, 'depth' AS column_name, 'depth' AS rule_name, depth AS value,
       'illegal depth' AS diagnosis,
       format('depth must be less than or equal to tot_depth_water_col ({})', tot_depth_water_col)
           AS extended_diagnosis
FROM clean_sampling s
JOIN first_observatory_row USING (site_id, habitat)
JOIN typed_values taken ON taken.value = depth
JOIN typed_values bound ON bound.value = tot_depth_water_col
WHERE taken.number > bound.number
