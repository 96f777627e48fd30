-- Each party with its company or person details merged.
SELECT p.party_id,
       CASE WHEN p.company IS NOT NULL THEN 'company' WHEN p.person IS NOT NULL THEN 'person' END AS kind,
       coalesce(struct_extract(p.company, 'name'), struct_extract(p.person, 'name')) AS name,
       coalesce(struct_extract(p.company, 'siret'), '') AS siret,
       CASE WHEN p.company IS NULL OR struct_extract(p.company, 'siret') IS NULL THEN '5'
            ELSE c.code || ' - ' || c.label END AS category
FROM party p LEFT JOIN code_list c ON c.code_id = struct_extract(p.company, 'category_id')
