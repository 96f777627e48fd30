-- Instalments of one fiscal year.
SELECT instalment_id, order_line_id, invoice_line_id, amount FROM instalment
WHERE CASE WHEN due_at IS NULL THEN NULL
            WHEN starts_at IS NOT NULL AND starts_at < due_at THEN year(starts_at)
            ELSE year(due_at) END = ${year}
