-- Ledger amounts that one unit's invoices carry for another unit's orders,
-- per fiscal year, order unit and invoicing unit (NULL units compared as values).
SELECT l.fiscal_year, d.structure_id AS order_structure_id, l.scope_unit AS invoice_structure_id,
       count(DISTINCT l.order_id) AS orders, count(DISTINCT l.invoice_line_id) AS invoice_lines,
       sum(l.scheduled) AS scheduled, sum(l.invoiced) AS invoiced, sum(l.paid) AS paid
FROM (${ledger_by_scope}) l JOIN trade_doc d ON d.doc_id = l.order_id
WHERE l.invoice_line_id IS NOT NULL AND d.structure_id IS DISTINCT FROM l.scope_unit
GROUP BY l.fiscal_year, d.structure_id, l.scope_unit
