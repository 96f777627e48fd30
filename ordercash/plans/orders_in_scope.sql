-- Enabled, live orders of the unit (or of the user's units) whose period
-- touches the year through some pair of start and end attribute rows.
WITH typed AS (
    SELECT entity_id, attribute_id,
           CASE WHEN tv = '' THEN TIMESTAMP '1900-01-01 00:00:00'
                WHEN regexp_full_match(tv, '\d{2}/\d{2}/\d{4}') THEN try_strptime(tv, '%d/%m/%Y')
                WHEN regexp_full_match(tv, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%d/%m/%Y %H:%M:%S')
                WHEN regexp_full_match(tv, '\d{4}-\d{2}-\d{2}') THEN try_strptime(tv, '%Y-%m-%d')
                WHEN regexp_full_match(tv, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(tv, '\d{8}') THEN try_strptime(tv, '%Y%m%d')
                WHEN regexp_full_match(tv, '\d{8} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%Y%m%d %H:%M:%S')
           END AS d
    FROM (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS tv
          FROM attribute_value WHERE attribute_id IN (34, 35))
)
SELECT cde.doc_id AS order_id, cde.structure_id
FROM trade_doc cde
WHERE cde.doc_type = 1400002 AND cde.disabled = 0
  AND cde.status_id IS NOT NULL AND cde.status_id NOT IN (1400029, 1405149)
  AND ((${structure_id} IS NOT NULL AND cde.structure_id = ${structure_id})
    OR (${structure_id} IS NULL AND cde.structure_id IN (
          SELECT structure_id FROM org_unit WHERE list_contains(viewer_ids, ${user_id}))))
  AND cde.product_id IN (SELECT product_id FROM product)
  AND cde.billed_id IN (SELECT party_id FROM party)
  AND cde.served_id IN (SELECT party_id FROM party)
  AND EXISTS (SELECT 1 FROM typed a JOIN typed b ON b.entity_id = a.entity_id
              WHERE a.entity_id = cde.doc_id AND a.attribute_id = 34 AND b.attribute_id = 35
                AND year(a.d) <= ${year} AND ${year} <= year(b.d))
