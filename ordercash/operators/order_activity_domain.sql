-- Activity-domain rows of orders with the code-list text they name.
WITH typed AS (
    SELECT entity_id, attribute_id, value, tv,
           CASE WHEN tv = '' THEN TIMESTAMP '1900-01-01 00:00:00'
                WHEN regexp_full_match(tv, '\d{2}/\d{2}/\d{4}') THEN try_strptime(tv, '%d/%m/%Y')
                WHEN regexp_full_match(tv, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%d/%m/%Y %H:%M:%S')
                WHEN regexp_full_match(tv, '\d{4}-\d{2}-\d{2}') THEN try_strptime(tv, '%Y-%m-%d')
                WHEN regexp_full_match(tv, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(tv, '\d{8}') THEN try_strptime(tv, '%Y%m%d')
                WHEN regexp_full_match(tv, '\d{8} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%Y%m%d %H:%M:%S')
           END AS d,
           CASE WHEN regexp_full_match(replace(tv, ',', '.'), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN TRY_CAST(round(TRY_CAST(replace(tv, ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS amt,
           CASE WHEN regexp_full_match(tv, '\d+') THEN TRY_CAST(tv AS BIGINT) END AS dom_id
    FROM (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS tv
          FROM attribute_value WHERE attribute_id IN (33, 34, 35, 43))
)
SELECT t.entity_id AS order_id, t.value, t.dom_id AS domain_id, c.text1 AS DOMAINE_ACT
FROM typed t
JOIN trade_doc d ON d.doc_id = t.entity_id AND d.doc_type = 1400002
LEFT JOIN code_list c ON c.code_id = t.dom_id
WHERE t.attribute_id = 33
