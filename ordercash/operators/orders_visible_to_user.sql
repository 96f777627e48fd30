-- Orders of the units a user may see.
SELECT doc_id AS order_id, structure_id FROM trade_doc
WHERE doc_type = 1400002
  AND structure_id IN (SELECT structure_id FROM org_unit WHERE list_contains(viewer_ids, ${user_id}))
