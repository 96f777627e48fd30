-- Each order's status and its code-list label.
SELECT d.doc_id AS order_id, d.status_id, c.label AS ETAT_COMMANDE
FROM trade_doc d LEFT JOIN code_list c ON c.code_id = d.status_id
WHERE d.doc_type = 1400002
