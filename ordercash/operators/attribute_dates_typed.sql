-- Period attribute rows (34 start, 35 end) with their text read as a timestamp:
-- trimmed text in dd/MM/yyyy, yyyy-MM-dd or yyyyMMdd, optionally followed by
-- a space and HH:mm:ss; blank text is 1900-01-01; anything else is NULL.
WITH rows AS (
    SELECT entity_id, attribute_id, value,
           regexp_replace(value, '^\s+|\s+$', '', 'g') AS tv
    FROM attribute_value
    WHERE attribute_id IN (34, 35)
)
SELECT entity_id, attribute_id, value,
       CASE WHEN tv = '' THEN TIMESTAMP '1900-01-01 00:00:00'
            WHEN regexp_full_match(tv, '\d{2}/\d{2}/\d{4}') THEN try_strptime(tv, '%d/%m/%Y')
            WHEN regexp_full_match(tv, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%d/%m/%Y %H:%M:%S')
            WHEN regexp_full_match(tv, '\d{4}-\d{2}-\d{2}') THEN try_strptime(tv, '%Y-%m-%d')
            WHEN regexp_full_match(tv, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(tv, '\d{8}') THEN try_strptime(tv, '%Y%m%d')
            WHEN regexp_full_match(tv, '\d{8} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%Y%m%d %H:%M:%S')
       END AS typed
FROM rows
