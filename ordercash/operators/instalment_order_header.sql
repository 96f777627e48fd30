-- Every instalment with its line's document and the order when it is one.
SELECT i.instalment_id, i.order_line_id, l.doc_id AS line_doc_id, d.doc_id AS order_id,
       d.status_id AS order_status_id, d.structure_id AS order_structure_id
FROM instalment i
LEFT JOIN trade_line l ON l.line_id = i.order_line_id
LEFT JOIN trade_doc d ON d.doc_id = l.doc_id AND d.doc_type = 1400002
