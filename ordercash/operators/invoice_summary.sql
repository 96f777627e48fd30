-- Each invoice with its lines, the credits on them and the instalments it bills.
SELECT d.doc_id AS invoice_id, d.structure_id, d.total, d.paid,
       (SELECT count(*) FROM trade_line l WHERE l.doc_id = d.doc_id) AS lines,
       (SELECT CAST(sum(l.total) AS DECIMAL(18,2)) FROM trade_line l WHERE l.doc_id = d.doc_id) AS lines_total,
       CAST(coalesce((SELECT sum(c.total) FROM trade_line c JOIN trade_line l ON l.line_id = c.source_line_id
                      WHERE l.doc_id = d.doc_id), 0) AS DECIMAL(18,2)) AS credit_total,
       (SELECT count(*) FROM instalment i JOIN trade_line l ON l.line_id = i.invoice_line_id
        WHERE l.doc_id = d.doc_id) AS instalments
FROM trade_doc d WHERE d.doc_type = 1400004
