-- Invoice lines against the live orders' instalments they bill, all years.
WITH live AS (
    SELECT i.invoice_line_id, i.amount, o.doc_id AS order_id
    FROM instalment i
    JOIN trade_line ol ON ol.line_id = i.order_line_id
    JOIN trade_doc o ON o.doc_id = ol.doc_id AND o.doc_type = 1400002
    WHERE o.status_id IS NOT NULL AND o.status_id NOT IN (1400029, 1405149) AND i.invoice_line_id IS NOT NULL
)
SELECT l.line_id, l.total, count(*) AS instalments, count(DISTINCT v.order_id) AS orders,
       CAST(sum(v.amount) AS DECIMAL(18,2)) AS billed, CAST(l.total - sum(v.amount) AS DECIMAL(18,2)) AS gap
FROM trade_line l
JOIN trade_doc d ON d.doc_id = l.doc_id AND d.doc_type = 1400004
JOIN live v ON v.invoice_line_id = l.line_id
GROUP BY l.line_id, l.total
