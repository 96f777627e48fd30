-- Ledger of every fiscal year per (year, order, invoice line), stated row by
-- row as for one year, for all years at once: every
-- count and sum is taken within the instalment's own fiscal year.
-- Shares are rounded once, half away from zero, to 6 places.
WITH fy AS (
    SELECT i.*,
           CASE WHEN i.due_at IS NULL THEN NULL
                WHEN i.starts_at IS NOT NULL AND i.starts_at < i.due_at THEN year(i.starts_at)
                ELSE year(i.due_at) END AS fiscal_year
    FROM instalment i
),
scope AS (
    SELECT fy.fiscal_year, fy.instalment_id, cde.doc_id AS order_id, fy.invoice_line_id, fy.amount
    FROM fy
    JOIN trade_line ol ON ol.line_id = fy.order_line_id
    JOIN trade_doc cde ON cde.doc_id = ol.doc_id AND cde.doc_type = 1400002
    LEFT JOIN trade_line il ON il.line_id = fy.invoice_line_id
    LEFT JOIN trade_doc fac ON fac.doc_id = il.doc_id
    WHERE fy.fiscal_year IS NOT NULL
      AND cde.status_id IS NOT NULL AND cde.status_id NOT IN (1400029, 1405149)
      AND (fy.invoice_line_id IS NULL
        OR (il.line_id IS NOT NULL AND fac.doc_id IS NOT NULL AND fac.doc_type IN (1400004, 1400049)))
),
cover AS (
    SELECT fiscal_year, invoice_line_id, count(*) AS n
    FROM scope WHERE invoice_line_id IS NOT NULL
    GROUP BY fiscal_year, invoice_line_id
),
nb_lines AS (
    SELECT doc_id, count(line_id) AS nb FROM trade_line GROUP BY doc_id
),
rowlevel AS (
    SELECT s.fiscal_year, s.order_id, s.invoice_line_id, s.amount, il.total AS line_total, fac.paid AS paid,
           cr.total AS credit_total, c.n, nb.nb
    FROM scope s
    JOIN cover c ON c.invoice_line_id = s.invoice_line_id AND c.fiscal_year = s.fiscal_year
    JOIN trade_line il ON il.line_id = s.invoice_line_id
    JOIN trade_doc fac ON fac.doc_id = il.doc_id
    LEFT JOIN trade_line cr ON cr.source_line_id = il.line_id
    LEFT JOIN nb_lines nb ON nb.doc_id = fac.doc_id
),
sums AS (
    SELECT fiscal_year, order_id, invoice_line_id, n, nb,
           sum(amount) AS s_amount,
           CAST(round((sum(line_total) + coalesce(sum(credit_total), 0)) * 100) AS HUGEINT) AS inv_cents,
           CAST(round((sum(paid) + coalesce(sum(credit_total), 0)) * 100) AS HUGEINT) AS paid_cents
    FROM rowlevel
    GROUP BY fiscal_year, order_id, invoice_line_id, n, nb
)
SELECT CAST(fiscal_year AS INTEGER) AS fiscal_year, order_id, invoice_line_id,
       CAST(s_amount AS DECIMAL(38,6)) AS scheduled,
       CAST(CAST(sign(inv_cents) * ((2 * abs(inv_cents) * 10000 + n) // (2 * n)) AS DECIMAL(18,0))
            * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(38,6)) AS invoiced,
       CAST(CAST(sign(paid_cents) * ((2 * abs(paid_cents) * 10000 + n * nb) // (2 * n * nb)) AS DECIMAL(18,0))
            * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(38,6)) AS paid
FROM sums
UNION ALL
SELECT CAST(fiscal_year AS INTEGER) AS fiscal_year, order_id, CAST(NULL AS BIGINT) AS invoice_line_id,
       CAST(sum(amount) AS DECIMAL(38,6)) AS scheduled,
       CAST(0 AS DECIMAL(38,6)) AS invoiced,
       CAST(0 AS DECIMAL(38,6)) AS paid
FROM scope WHERE invoice_line_id IS NULL
GROUP BY fiscal_year, order_id
