-- uses: official_names
SELECT lookup_id AS tax_id, name, fetched_at FROM official_names WHERE authority = 'taxon'
