-- Instalments whose link leads to an invoice, a credit note or no typed header.
SELECT i.instalment_id, i.invoice_line_id, d.doc_type AS invoice_doc_type
FROM instalment i
LEFT JOIN trade_line l ON l.line_id = i.invoice_line_id
LEFT JOIN trade_doc d ON d.doc_id = l.doc_id
WHERE d.doc_type IS NULL OR d.doc_type IN (1400004, 1400049)
