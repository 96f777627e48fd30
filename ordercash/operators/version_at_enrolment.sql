-- Each distinct enrolment link of an order with the version of the order created last by then.
WITH links AS (
    SELECT DISTINCT l.doc_id, l.enrolment_id, l.linked_at, d.reference
    FROM doc_link l JOIN trade_doc d ON d.doc_id = l.doc_id AND d.doc_type = 1400002
    WHERE l.link_type = 'enrolment' AND l.enrolment_id IS NOT NULL
)
SELECT l.doc_id, l.enrolment_id, l.linked_at, v.doc_id AS order_id, v.version
FROM links l LEFT JOIN trade_doc v
  ON v.reference = l.reference AND v.doc_type = 1400002 AND v.created_at <= l.linked_at
QUALIFY row_number() OVER (
    PARTITION BY l.doc_id, l.enrolment_id, l.linked_at
    ORDER BY v.created_at DESC NULLS LAST, v.version DESC NULLS LAST, v.doc_id DESC NULLS LAST) = 1
