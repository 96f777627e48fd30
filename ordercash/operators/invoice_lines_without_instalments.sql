-- Invoice lines that no instalment names.
SELECT l.line_id, l.doc_id, l.product_id, l.total
FROM trade_line l JOIN trade_doc d ON d.doc_id = l.doc_id AND d.doc_type = 1400004
WHERE NOT EXISTS (SELECT 1 FROM instalment i WHERE i.invoice_line_id = l.line_id)
