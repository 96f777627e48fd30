-- Ledger totals per fiscal year and product family with everything below the family.
WITH RECURSIVE up(family_id, above_id) AS (
    SELECT family_id, family_id FROM family
    UNION
    SELECT up.family_id, p.family_id
    FROM up
    JOIN family f ON f.family_id = up.above_id
    JOIN family p ON p.family_id = f.parent_id
),
linked AS (SELECT product_id, unnest(family_ids) AS family_id FROM product),
member AS (SELECT DISTINCT l.product_id, up.above_id AS family_id FROM linked l JOIN up ON up.family_id = l.family_id),
ledger AS (${ledger_all_years})
SELECT l.fiscal_year, f.family_id, f.code, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.scheduled) AS DECIMAL(38,6)) AS scheduled,
       CAST(sum(l.invoiced) AS DECIMAL(38,6)) AS invoiced,
       CAST(sum(l.paid) AS DECIMAL(38,6)) AS paid
FROM ledger l
JOIN trade_doc d ON d.doc_id = l.order_id
JOIN member m ON m.product_id = d.product_id
JOIN family f ON f.family_id = m.family_id
GROUP BY l.fiscal_year, f.family_id, f.code
