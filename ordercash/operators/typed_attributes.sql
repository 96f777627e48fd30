-- The four report attributes per entity: trimmed texts, repeats once, two
-- different texts make the attribute NULL and set conflict.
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
),
per AS (
    SELECT entity_id,
           count(DISTINCT CASE WHEN attribute_id = 34 THEN tv END) AS n34,
           count(DISTINCT CASE WHEN attribute_id = 35 THEN tv END) AS n35,
           count(DISTINCT CASE WHEN attribute_id = 43 THEN tv END) AS n43,
           count(DISTINCT CASE WHEN attribute_id = 33 THEN tv END) AS n33,
           min(CASE WHEN attribute_id = 34 THEN d END) AS d34,
           min(CASE WHEN attribute_id = 35 THEN d END) AS d35,
           min(CASE WHEN attribute_id = 43 THEN amt END) AS a43,
           min(CASE WHEN attribute_id = 33 THEN dom_id END) AS i33
    FROM typed GROUP BY entity_id
)
SELECT p.entity_id,
       CASE WHEN n34 = 1 THEN d34 END AS starts_at,
       CASE WHEN n35 = 1 THEN d35 END AS ends_at,
       CASE WHEN n43 = 1 THEN a43 END AS contract_amount,
       CASE WHEN n33 = 1 THEN c.text1 END AS domain,
       (n34 > 1 OR n35 > 1 OR n43 > 1 OR n33 > 1) AS conflict
FROM per p LEFT JOIN code_list c ON c.code_id = p.i33
