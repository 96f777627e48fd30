-- Ledger rows of invoice lines billing several in-scope instalments.
SELECT l.* FROM (${ledger}) l WHERE l.invoice_line_id IN (SELECT invoice_line_id FROM (${coverage}) c WHERE n > 1)
