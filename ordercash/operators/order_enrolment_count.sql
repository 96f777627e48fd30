-- Enrolment links of each order, repeats counted.
SELECT d.doc_id AS order_id, CAST(coalesce(e.n, 0) AS BIGINT) AS NB_INS
FROM trade_doc d
LEFT JOIN (SELECT doc_id, count(*) AS n FROM doc_link WHERE link_type = 'enrolment' GROUP BY doc_id) e
       ON e.doc_id = d.doc_id
WHERE d.doc_type = 1400002
