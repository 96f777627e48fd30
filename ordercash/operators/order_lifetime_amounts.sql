-- Each order's ledger amounts over all fiscal years, next to its total.
SELECT l.order_id, any_value(d.total) AS total, count(DISTINCT l.fiscal_year) AS years,
       sum(l.scheduled) AS scheduled, sum(l.invoiced) AS invoiced, sum(l.paid) AS paid
FROM (${ledger_all_years}) l JOIN trade_doc d ON d.doc_id = l.order_id
GROUP BY l.order_id
