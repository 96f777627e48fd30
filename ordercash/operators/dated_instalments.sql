-- In-scope instalments of all fiscal years with the dates of their order and invoice.
SELECT o.structure_id, i.amount, i.starts_at, i.due_at, o.created_at AS ordered_at, v.created_at AS invoiced_at
FROM instalment i
JOIN trade_line ol ON ol.line_id = i.order_line_id
JOIN trade_doc o ON o.doc_id = ol.doc_id AND o.doc_type = 1400002 AND o.status_id NOT IN (1400029, 1405149)
LEFT JOIN trade_line il ON il.line_id = i.invoice_line_id
LEFT JOIN trade_doc v ON v.doc_id = il.doc_id AND v.doc_type IN (1400004, 1400049)
WHERE i.due_at IS NOT NULL AND (i.invoice_line_id IS NULL OR v.doc_id IS NOT NULL)
