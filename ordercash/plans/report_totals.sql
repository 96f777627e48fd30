-- Totals of the yearly report: all orders, by unit, by product theme and by payer category.
WITH per_order AS (
    SELECT s.order_id, u.code AS CODE_STRUCTURE, th.TYPOLOGIE_PRODUIT, p.TIERS_CAT, e.NB_INS,
           l.scheduled, l.invoiced, l.paid
    FROM (${orders_in_scope}) s
    JOIN trade_doc d ON d.doc_id = s.order_id
    LEFT JOIN org_unit u ON u.structure_id = s.structure_id
    JOIN (${product_theme}) th ON th.product_id = d.product_id
    JOIN (${resolve_parties}) p ON p.order_id = s.order_id
    JOIN (${order_enrolment_count}) e ON e.order_id = s.order_id
    LEFT JOIN (SELECT order_id, sum(scheduled) AS scheduled, sum(invoiced) AS invoiced, sum(paid) AS paid
               FROM (${ledger}) GROUP BY order_id) l ON l.order_id = s.order_id
)
SELECT CAST(3 - bit_count(GROUPING(CODE_STRUCTURE, TYPOLOGIE_PRODUIT, TIERS_CAT)) AS INTEGER) AS level,
       CODE_STRUCTURE, TYPOLOGIE_PRODUIT, TIERS_CAT, count(*) AS orders, CAST(sum(NB_INS) AS BIGINT) AS NB_INS,
       CAST(sum(scheduled) AS DECIMAL(38,6)) AS MONTANT_ECH_EX,
       CAST(sum(invoiced) AS DECIMAL(38,6)) AS MONTANT_FACTURE_EX,
       CAST(sum(paid) AS DECIMAL(38,6)) AS MONTANT_REGLE_EX
FROM per_order
GROUP BY ROLLUP (CODE_STRUCTURE, TYPOLOGIE_PRODUIT, TIERS_CAT)
HAVING count(*) > 0
