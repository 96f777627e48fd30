-- Each order's total against the sum of all its instalments.
WITH s AS (
    SELECT ol.doc_id, count(*) AS n, sum(i.amount) AS total
    FROM instalment i JOIN trade_line ol ON ol.line_id = i.order_line_id
    GROUP BY ol.doc_id
)
SELECT d.doc_id AS order_id, d.total, coalesce(s.n, 0) AS instalments,
       CAST(s.total AS DECIMAL(18,2)) AS scheduled_total, CAST(d.total - s.total AS DECIMAL(18,2)) AS difference
FROM trade_doc d LEFT JOIN s ON s.doc_id = d.doc_id
WHERE d.doc_type = 1400002
