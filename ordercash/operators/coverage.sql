-- In-scope instalments per invoice line of one fiscal year.
SELECT invoice_id, invoice_line_id, count(*) AS n
FROM (${instalments_in_scope}) s
WHERE invoice_line_id IS NOT NULL
GROUP BY invoice_id, invoice_line_id
