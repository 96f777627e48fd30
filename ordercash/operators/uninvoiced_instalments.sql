-- Instalments with no invoice link.
SELECT instalment_id, order_line_id, amount, due_at FROM instalment WHERE invoice_line_id IS NULL
