-- uses: clean_observatory, rule_organization_ids, rule_environment_terms
WITH proposals AS (
    SELECT site_id, sheet, row_no, map(list(column_name), list(repair)) AS repairs,
           count(repair) AS repaired, count(*) - count(repair) AS left_open
    FROM (FROM rule_organization_ids UNION ALL FROM rule_environment_terms)
    GROUP BY ALL
)
SELECT o.* EXCLUDE (sheet) REPLACE (
           coalesce(repairs['organization_edmoid'], organization_edmoid) AS organization_edmoid,
           coalesce(repairs['env_broad_biome'], env_broad_biome) AS env_broad_biome,
           coalesce(repairs['env_local'], env_local) AS env_local
       ),
       coalesce(repaired, 0)::INT AS repaired_cells, coalesce(left_open, 0)::INT AS open_cells
FROM clean_observatory o LEFT JOIN proposals USING (site_id, sheet, row_no)
