-- Per order, the scheduled amount of the year that no invoice covers.
SELECT l.* FROM (${ledger}) l WHERE l.invoice_line_id IS NULL
