-- The six sheets.
SELECT *, habitat[1] || tab[1] AS sheet, habitat || '_' || tab || '.csv' AS file_name
FROM (
    SELECT habitat, unnest(['measured', 'observatory', 'sampling']) AS tab
    FROM unnest(['sediment', 'water']) AS habitats(habitat)
)
