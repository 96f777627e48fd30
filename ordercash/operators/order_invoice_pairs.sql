-- Which invoices bill which orders, with both references and units.
SELECT o.doc_id AS order_id, v.doc_id AS invoice_id, any_value(o.reference) AS order_reference,
       any_value(v.reference) AS invoice_reference, any_value(o.structure_id) AS order_structure_id,
       any_value(v.structure_id) AS invoice_structure_id, count(*) AS instalments,
       any_value(o.structure_id = v.structure_id) AS same_structure
FROM instalment i
JOIN trade_line ol ON ol.line_id = i.order_line_id
JOIN trade_doc o ON o.doc_id = ol.doc_id AND o.doc_type = 1400002
JOIN trade_line il ON il.line_id = i.invoice_line_id
JOIN trade_doc v ON v.doc_id = il.doc_id AND v.doc_type = 1400004
GROUP BY o.doc_id, v.doc_id
