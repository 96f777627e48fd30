-- Due, uninvoiced instalments of live orders, per order.
SELECT o.doc_id AS order_id, o.structure_id, count(*) AS instalments,
       CAST(sum(i.amount) AS DECIMAL(18,2)) AS amount, min(i.due_at) AS oldest_due
FROM instalment i
JOIN trade_line ol ON ol.line_id = i.order_line_id
JOIN trade_doc o ON o.doc_id = ol.doc_id AND o.doc_type = 1400002
WHERE i.invoice_line_id IS NULL AND i.due_at < ${as_of}
  AND o.status_id IS NOT NULL AND o.status_id NOT IN (1400029, 1405149)
GROUP BY o.doc_id, o.structure_id
