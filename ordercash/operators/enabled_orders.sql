-- Order documents whose disabled flag is 0.
SELECT doc_id, status_id, structure_id FROM trade_doc WHERE doc_type = 1400002 AND disabled = 0
