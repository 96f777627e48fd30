-- Code of each order's unit.
SELECT d.doc_id AS order_id, o.code AS CODE_STRUCTURE
FROM trade_doc d LEFT JOIN org_unit o ON o.structure_id = d.structure_id
WHERE d.doc_type = 1400002
