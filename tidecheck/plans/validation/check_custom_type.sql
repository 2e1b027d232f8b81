-- A valid id's sixteen characters, weighted by descending powers of two, add up to 1 modulo 11.
-- uses: clean_cells, resolve_sheet_schemas
SELECT site_id, sheet, row_no, column_name, value
FROM clean_cells JOIN resolve_sheet_schemas USING (sheet, column_name)
WHERE ends_with(column_name, '_orcid') AND NOT (
    regexp_full_match(value, '(\d{4}-){3}\d{3}[\dX]')
    AND list_sum(list_transform(
        string_split(replace(value, '-', '')[:16], ''),
        lambda digit, place: (strpos('0123456789X', digit) - 1) * (1 << (16 - place))
    )) % 11 = 1
)
