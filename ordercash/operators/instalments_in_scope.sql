-- Instalments of one fiscal year on live orders with their valid billing link.
WITH scope AS (
    SELECT CAST(CASE WHEN i.due_at IS NULL THEN NULL
            WHEN i.starts_at IS NOT NULL AND i.starts_at < i.due_at THEN year(i.starts_at)
            ELSE year(i.due_at) END AS INTEGER) AS fiscal_year,
           i.instalment_id, o.doc_id AS order_id, o.structure_id AS order_structure_id,
           i.order_line_id, i.invoice_line_id, i.amount, v.doc_id AS invoice_id, v.structure_id AS invoice_structure_id
    FROM instalment i
    JOIN trade_line ol ON ol.line_id = i.order_line_id
    JOIN trade_doc o ON o.doc_id = ol.doc_id AND o.doc_type = 1400002
    LEFT JOIN trade_line il ON il.line_id = i.invoice_line_id
    LEFT JOIN trade_doc v ON v.doc_id = il.doc_id
    WHERE o.status_id IS NOT NULL AND o.status_id NOT IN (1400029, 1405149) AND i.due_at IS NOT NULL
      AND (i.invoice_line_id IS NULL OR (il.line_id IS NOT NULL AND v.doc_id IS NOT NULL
                                         AND v.doc_type IN (1400004, 1400049)))
)
SELECT instalment_id, order_id, order_line_id, invoice_id, invoice_line_id, amount
FROM scope
WHERE fiscal_year = ${year}
  AND (${structure_id} IS NULL
       OR (invoice_line_id IS NULL AND order_structure_id = ${structure_id})
       OR (invoice_line_id IS NOT NULL AND invoice_structure_id = ${structure_id}))
