-- uses: official_names
SELECT lookup_id AS orcid, name, fetched_at FROM official_names WHERE authority = 'person'
