-- uses: list_items
SELECT * EXCLUDE (items), 'organization edmoid error' AS diagnosis,
       'organization edmoid should be a list of URIs' AS extended_diagnosis,
       CASE WHEN list_bool_and([regexp_full_match(item, '[+-]?\d+') FOR item IN items])
            THEN array_to_string([
                'https://edmo.seadatanet.org/report/'
                || coalesce(if(item[1] = '-', '-', '') || nullif(ltrim(item, '+-0'), ''), '0')
                FOR item IN items
            ], ';') END AS repair
FROM list_items
WHERE column_name = 'organization_edmoid'
