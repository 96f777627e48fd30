-- All-years ledger per fiscal year and the order's billed party.
SELECT l.fiscal_year, d.billed_id, count(DISTINCT l.order_id) AS orders,
       sum(l.scheduled) AS scheduled, sum(l.invoiced) AS invoiced, sum(l.paid) AS paid
FROM (${ledger_all_years}) l JOIN trade_doc d ON d.doc_id = l.order_id
GROUP BY l.fiscal_year, d.billed_id
