-- Document table columns exactly as stored.
SELECT doc_id, doc_type, status_id, structure_id, disabled, total, paid, created_at FROM trade_doc
