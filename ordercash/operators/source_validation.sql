-- Broken links and unusable rows, one row per (rule, offending row).
SELECT 'order_line_missing' AS rule, 'instalment' AS table_name, instalment_id AS row_id FROM instalment i
WHERE NOT EXISTS (SELECT 1 FROM trade_line l WHERE l.line_id = i.order_line_id)
UNION ALL
SELECT 'invoice_line_missing', 'instalment', instalment_id FROM instalment i
WHERE i.invoice_line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trade_line l WHERE l.line_id = i.invoice_line_id)
UNION ALL
SELECT 'invoice_line_not_billing', 'instalment', i.instalment_id FROM instalment i
JOIN trade_line l ON l.line_id = i.invoice_line_id JOIN trade_doc d ON d.doc_id = l.doc_id
WHERE d.doc_type NOT IN (1400004, 1400049)
UNION ALL
SELECT 'line_header_missing', 'trade_line', line_id FROM trade_line l
WHERE NOT EXISTS (SELECT 1 FROM trade_doc d WHERE d.doc_id = l.doc_id)
UNION ALL
SELECT 'credit_source_missing', 'trade_line', line_id FROM trade_line c
WHERE c.source_line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trade_line l WHERE l.line_id = c.source_line_id)
UNION ALL
SELECT 'party_missing', 'trade_doc', doc_id FROM trade_doc d
WHERE d.doc_type = 1400002
  AND (NOT EXISTS (SELECT 1 FROM party p WHERE p.party_id = d.billed_id)
       OR NOT EXISTS (SELECT 1 FROM party p WHERE p.party_id = d.served_id))
UNION ALL
SELECT 'product_missing', 'trade_doc', doc_id FROM trade_doc d
WHERE d.doc_type = 1400002 AND d.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = d.product_id)
UNION ALL
SELECT 'due_date_missing', 'instalment', instalment_id FROM instalment WHERE due_at IS NULL
