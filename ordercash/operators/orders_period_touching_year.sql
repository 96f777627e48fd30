-- Orders whose typed period (conflicts and unreadable texts NULL) encloses the year.
WITH ta AS (${typed_attributes})
SELECT d.doc_id AS order_id, ta.starts_at, ta.ends_at
FROM trade_doc d JOIN ta ON ta.entity_id = d.doc_id
WHERE d.doc_type = 1400002 AND ta.starts_at IS NOT NULL AND ta.ends_at IS NOT NULL
  AND year(ta.starts_at) <= ${year} AND year(ta.ends_at) >= ${year}
