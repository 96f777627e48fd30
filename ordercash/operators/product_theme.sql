-- Each product with the code and label of its main theme.
SELECT p.product_id, p.theme_id, c.code AS CODE_TYPOLOGIE_PRODUIT, c.label AS TYPOLOGIE_PRODUIT
FROM product p LEFT JOIN code_list c ON c.code_id = p.theme_id
