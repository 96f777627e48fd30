-- Every instalment with its invoice line and that line's header.
SELECT i.instalment_id, i.invoice_line_id, l.total AS line_total, l.doc_id AS invoice_id,
       d.doc_type AS invoice_doc_type, d.structure_id AS invoice_structure_id, d.paid AS invoice_paid
FROM instalment i
LEFT JOIN trade_line l ON l.line_id = i.invoice_line_id
LEFT JOIN trade_doc d ON d.doc_id = l.doc_id
