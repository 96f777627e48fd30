-- Contract amount rows (attribute 43) read as decimal(12,2): trimmed, decimal
-- comma read as a point, a signed decimal number rounded half away from zero.
WITH rows AS (
    SELECT entity_id, value,
           replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',', '.') AS tv
    FROM attribute_value
    WHERE attribute_id = 43
)
SELECT entity_id, value,
       CASE WHEN regexp_full_match(tv, '[+-]?(\d+(\.\d*)?|\.\d+)')
            THEN TRY_CAST(round(TRY_CAST(tv AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS amount
FROM rows
