-- Share of instalments still uninvoiced after each delay, open ones counting for as long as they were watched.
WITH delays AS (
    SELECT structure_id, coalesce(invoiced_at < ${as_of}, false) AS is_billed,
           CAST(floor(greatest(epoch_us(CASE WHEN invoiced_at < ${as_of} THEN invoiced_at ELSE ${as_of} END) - epoch_us(due_at), 0)
                      / 86400000000) AS BIGINT) AS delay_days
    FROM (${dated_instalments}) WHERE due_at < ${as_of}
),
steps AS (
    SELECT a.structure_id, a.delay_days, a.billed,
           (SELECT count(*) FROM delays b WHERE b.structure_id IS NOT DISTINCT FROM a.structure_id AND b.delay_days >= a.delay_days) AS at_risk
    FROM (SELECT structure_id, delay_days, count(*) AS billed FROM delays WHERE is_billed GROUP BY ALL) a
)
SELECT structure_id, delay_days, at_risk, billed,
       product(1 - billed / at_risk) OVER (PARTITION BY structure_id ORDER BY delay_days) AS still_open
FROM steps
