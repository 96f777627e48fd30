-- Distinct attribute texts of 33, 34, 35 and 43 that are neither blank nor readable.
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
           regexp_full_match(tv, '\d+') AS is_id
    FROM (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS tv
          FROM attribute_value WHERE attribute_id IN (33, 34, 35, 43))
)
SELECT entity_id, attribute_id, value, count(*) AS copies
FROM typed
WHERE value IS NOT NULL AND NOT coalesce(tv = '' OR CASE WHEN attribute_id IN (34, 35) THEN d IS NOT NULL
                                   WHEN attribute_id = 43 THEN amt IS NOT NULL
                                   ELSE is_id END, false)
GROUP BY entity_id, attribute_id, value
