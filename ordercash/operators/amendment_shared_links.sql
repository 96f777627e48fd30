-- Invoice lines named through a replaced order and through another order.
WITH links AS (
    SELECT i.invoice_line_id, o.doc_id AS order_id, coalesce(o.status_id = 1400029, false) AS replaced
    FROM instalment i
    JOIN trade_line ol ON ol.line_id = i.order_line_id
    JOIN trade_doc o ON o.doc_id = ol.doc_id AND o.doc_type = 1400002
    WHERE i.invoice_line_id IS NOT NULL
)
SELECT invoice_line_id, count(DISTINCT CASE WHEN replaced THEN order_id END) AS replaced_orders,
       count(DISTINCT CASE WHEN NOT replaced THEN order_id END) AS other_orders
FROM links GROUP BY invoice_line_id
HAVING count(DISTINCT CASE WHEN replaced THEN order_id END) > 0
   AND count(DISTINCT CASE WHEN NOT replaced THEN order_id END) > 0
