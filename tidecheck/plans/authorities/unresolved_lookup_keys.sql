-- uses: distinct_lookup_keys, authority_answers
SELECT authority, lookup_id, uses, sites,
       if(count(fetched_at) = 0, 'never fetched', 'no usable answer') AS reason,
       max(fetched_at) AS last_fetched_at
FROM distinct_lookup_keys LEFT JOIN authority_answers USING (authority, lookup_id)
GROUP BY ALL
HAVING count(name) = 0
