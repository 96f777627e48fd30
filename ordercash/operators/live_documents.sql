-- Documents of any type whose status is set and neither replaced nor abandoned.
SELECT doc_id, doc_type, status_id FROM trade_doc
WHERE status_id IS NOT NULL AND status_id NOT IN (1400029, 1405149)
