-- uses: clean_sampling, taxon_names_from_pages, authority_answers
SELECT *, CASE WHEN name_when_received IS NULL THEN 'unknown then'
               WHEN name_when_received = scientific_name THEN 'renamed since'
               ELSE 'wrong then' END AS verdict
FROM (
    SELECT site_id, habitat, row_no, s.tax_id, scientific_name, t.name AS current_name, (
        SELECT a.name FROM authority_answers a
        WHERE a.authority = 'taxon' AND a.lookup_id = s.tax_id AND a.name IS NOT NULL
          AND a.fetched_at <= s.received_at
        ORDER BY a.fetched_at DESC, a.name DESC LIMIT 1
    ) AS name_when_received
    FROM clean_sampling s JOIN taxon_names_from_pages t USING (tax_id)
    WHERE scientific_name <> t.name
)
