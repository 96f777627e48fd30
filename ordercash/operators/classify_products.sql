-- Family, sub-family and theme per product, identical classifications merged and counted.
WITH links AS (
    SELECT product_id, code, theme_id,
           unnest(CASE WHEN family_ids IS NULL OR len(family_ids) = 0 THEN [NULL::BIGINT] ELSE family_ids END) AS family_id
    FROM product
)
SELECT l.product_id, fm.code AS CODE_FAMILLE, fm.label AS LIB_FAMILLE, f.code AS CODE_SS_FAM,
       f.label AS LIB_SS_FAMILLE, any_value(l.code) AS CODE_PRODUIT,
       any_value(th.code) AS CODE_TYPOLOGIE_PRODUIT, any_value(th.label) AS TYPOLOGIE_PRODUIT,
       count(*) AS link_count
FROM links l
LEFT JOIN family f ON f.family_id = l.family_id
LEFT JOIN family fm ON fm.family_id = f.parent_id
LEFT JOIN code_list th ON th.code_id = l.theme_id
GROUP BY l.product_id, fm.code, fm.label, f.code, f.label
