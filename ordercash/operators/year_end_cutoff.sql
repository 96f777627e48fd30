-- Instalments to accrue and to defer at the close of each year, per order.
WITH scope AS MATERIALIZED (
    SELECT CASE WHEN i.starts_at IS NOT NULL AND i.starts_at < i.due_at THEN year(i.starts_at) ELSE year(i.due_at) END AS fy,
           o.doc_id AS order_id, o.structure_id, i.amount, v.created_at AS invoiced_at
    FROM instalment i
    JOIN trade_line ol ON ol.line_id = i.order_line_id
    JOIN trade_doc o ON o.doc_id = ol.doc_id AND o.doc_type = 1400002
    LEFT JOIN trade_line il ON il.line_id = i.invoice_line_id
    LEFT JOIN trade_doc v ON v.doc_id = il.doc_id
    WHERE o.status_id IS NOT NULL AND o.status_id NOT IN (1400029, 1405149) AND i.due_at IS NOT NULL
      AND (i.invoice_line_id IS NULL
           OR (v.doc_id IS NOT NULL AND (v.doc_type IS NULL OR v.doc_type IN (1400004, 1400049))))
),
years AS (
    SELECT s.*, CAST(unnest(range(${first_year}, ${last_year} + 1)) AS INTEGER) AS close_year FROM scope s
),
closes AS (
    SELECT *, coalesce(invoiced_at < make_timestamp(close_year + 1, 1, 1, 0, 0, 0), FALSE) AS billed FROM years
)
SELECT close_year, order_id, structure_id,
       count(*) FILTER (NOT billed) AS accrued_instalments,
       CAST(coalesce(sum(amount) FILTER (NOT billed), 0) AS DECIMAL(18,2)) AS accrued,
       count(*) FILTER (billed) AS deferred_instalments,
       CAST(coalesce(sum(amount) FILTER (billed), 0) AS DECIMAL(18,2)) AS deferred
FROM closes
WHERE (fy <= close_year) = (NOT billed)
GROUP BY close_year, order_id, structure_id
