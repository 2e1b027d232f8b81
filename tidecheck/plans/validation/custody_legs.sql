-- Each pair of custody dates that a sampling row has, with the days between them.
-- uses: clean_cells, typed_values
WITH dates AS (
    SELECT site_id, sheet, row_no, column_name, value, day
    FROM clean_cells JOIN typed_values USING (value)
    WHERE sheet[2] = 's' AND day IS NOT NULL
)
SELECT site_id, sheet, row_no, x.column_name, x.value, y.column_name AS earlier_column,
       y.value AS earlier_value, x.column_name || '_after_' || y.column_name AS leg,
       x.day - y.day AS days
FROM dates x JOIN dates y USING (site_id, sheet, row_no)
WHERE leg IN (
    'ship_date_after_samp_store_date', 'ship_date_seq_after_ship_date',
    'arr_date_hq_after_ship_date',
    'arr_date_seq_after_arr_date_hq', 'arr_date_seq_after_ship_date_seq'
)
