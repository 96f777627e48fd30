-- Invoices whose total net of credits is not exactly paid.
WITH s AS (
    SELECT d.doc_id AS invoice_id, d.billed_id, d.total, d.paid,
           CAST(coalesce((SELECT sum(c.total) FROM trade_line c JOIN trade_line l ON l.line_id = c.source_line_id
                          WHERE l.doc_id = d.doc_id), 0) AS DECIMAL(18,2)) AS credits
    FROM trade_doc d WHERE d.doc_type = 1400004
)
SELECT invoice_id, billed_id, total, paid, credits,
       CAST(total + credits - coalesce(paid, 0) AS DECIMAL(18,2)) AS balance
FROM s WHERE total IS NULL OR total + credits - coalesce(paid, 0) <> 0
