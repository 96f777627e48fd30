-- Served (CLIENT_) and billed (TIERS_) party of each order whose two parties exist.
WITH pp AS (${party_profile})
SELECT d.doc_id AS order_id, s.category AS CLIENT_CAT, s.siret AS CLIENT_SIRET, s.name AS CLIENT_NOM,
       CASE WHEN d.billed_id <> d.served_id THEN 'Oui' ELSE 'Non' END AS SUBRO,
       b.category AS TIERS_CAT, b.siret AS TIERS_SIRET, b.name AS TIERS_NOM
FROM trade_doc d
JOIN pp s ON s.party_id = d.served_id
JOIN pp b ON b.party_id = d.billed_id
WHERE d.doc_type = 1400002
