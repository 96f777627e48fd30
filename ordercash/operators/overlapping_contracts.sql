-- Pairs of live orders of one served party and product whose typed periods share a day.
WITH typed AS (${typed_attributes}),
periods AS (
    SELECT d.doc_id, d.served_id, d.product_id, CAST(a.starts_at AS DATE) AS first_day, CAST(a.ends_at AS DATE) AS last_day
    FROM trade_doc d JOIN typed a ON a.entity_id = d.doc_id
    WHERE d.doc_type = 1400002 AND d.disabled = 0 AND d.status_id NOT IN (1400029, 1405149)
      AND d.served_id IS NOT NULL AND d.product_id IS NOT NULL
)
SELECT a.doc_id AS order_id, b.doc_id AS other_order_id, a.served_id, a.product_id,
       greatest(a.first_day, b.first_day) AS overlap_start, least(a.last_day, b.last_day) AS overlap_end,
       CAST(date_diff('day', greatest(a.first_day, b.first_day), least(a.last_day, b.last_day)) + 1 AS INTEGER) AS overlap_days
FROM periods a JOIN periods b
  ON a.served_id = b.served_id AND a.product_id = b.product_id AND a.doc_id < b.doc_id
WHERE a.first_day <= a.last_day AND b.first_day <= b.last_day
  AND DATE '1900-01-01' NOT IN (a.first_day, a.last_day, b.first_day, b.last_day)
  AND a.first_day <= b.last_day AND b.first_day <= a.last_day
