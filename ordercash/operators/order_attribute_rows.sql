-- Each order with every row of one attribute; NULL value when it has none.
SELECT d.doc_id AS order_id, a.value
FROM trade_doc d
LEFT JOIN attribute_value a ON a.entity_id = d.doc_id AND a.attribute_id = ${attribute_id}
WHERE d.doc_type = 1400002
