-- Highest amount ordered and not yet invoiced, per unit and calendar year, looked up for every single day.
WITH spans AS (
    SELECT structure_id, coalesce(amount, 0) AS amount, CAST(ordered_at AS DATE) AS opened, CAST(invoiced_at AS DATE) AS closed
    FROM (${dated_instalments})
),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM range(TIMESTAMP '${first_year}-01-01', TIMESTAMP '${last_year}-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
),
changes AS (
    SELECT structure_id, opened AS day, 1 AS n, amount FROM spans WHERE closed IS NULL OR opened < closed
    UNION ALL
    SELECT structure_id, closed, -1, -amount FROM spans WHERE opened < closed
),
summed AS (SELECT structure_id, day, sum(n) AS n, sum(amount) AS amount FROM changes GROUP BY ALL),
daily AS (
    SELECT u.structure_id, d.day, coalesce(sum(s.n), 0) AS n, coalesce(sum(s.amount), 0) AS amount
    FROM (SELECT DISTINCT structure_id FROM spans) u CROSS JOIN days d
    LEFT JOIN summed s ON s.structure_id IS NOT DISTINCT FROM u.structure_id AND s.day <= d.day
    GROUP BY ALL
)
SELECT structure_id, CAST(year(day) AS INTEGER) AS year, max(amount) AS peak,
       arg_min(day, (-amount, day)) AS peak_day
FROM daily GROUP BY ALL HAVING max(n) > 0
