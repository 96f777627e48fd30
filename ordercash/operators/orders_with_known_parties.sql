-- Orders whose product and both parties exist.
SELECT d.doc_id AS order_id, p.code AS product_code, d.billed_id, d.served_id
FROM trade_doc d
JOIN product p ON p.product_id = d.product_id
WHERE d.doc_type = 1400002
  AND d.billed_id IN (SELECT party_id FROM party)
  AND d.served_id IN (SELECT party_id FROM party)
