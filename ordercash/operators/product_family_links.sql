-- One row per family link of each product; one NULL row for an empty or NULL list.
WITH links AS (
    SELECT product_id,
           unnest(CASE WHEN family_ids IS NULL OR len(family_ids) = 0 THEN [NULL::BIGINT] ELSE family_ids END) AS family_id
    FROM product
)
SELECT l.product_id, l.family_id, f.code AS family_code, f.label AS family_label
FROM links l LEFT JOIN family f ON f.family_id = l.family_id
