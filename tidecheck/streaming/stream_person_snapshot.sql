-- uses: person_names_from_responses
SELECT orcid, name, n.fetched_at AS named_at, min(r.fetched_at) AS first_fetched_at,
       max(r.fetched_at) AS last_fetched_at, coalesce(n.fetched_at < max(r.fetched_at), true)
           AS stale
FROM person_responses r LEFT JOIN person_names_from_responses n USING (orcid)
GROUP BY orcid, name, n.fetched_at
