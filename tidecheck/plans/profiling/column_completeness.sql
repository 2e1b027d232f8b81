-- uses: clean_cells, resolve_sheet_schemas
SELECT site_id, sheet, column_name, count(*) AS sheet_rows, count(value) AS present,
       count(*) FILTER (value IS NULL AND stripped <> '') AS spelt_missing,
       count(*) FILTER (value <> raw) AS padded, count(DISTINCT value) AS distinct_values,
       count(value) / count(*) AS filled_share
FROM clean_cells SEMI JOIN resolve_sheet_schemas USING (sheet, column_name)
GROUP BY ALL
