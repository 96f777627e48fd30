-- First moment at which each instalment is past its due date and not invoiced, if before ${before}.
WITH state AS (
    SELECT instalment_id, kind, due_at, happened_at,
           lead(happened_at) OVER (PARTITION BY instalment_id ORDER BY happened_at, event_id) AS until
    FROM instalment_event
    WHERE arrived_at <= happened_at + INTERVAL 7 DAY
),
overdue AS (
    SELECT instalment_id, due_at, until, greatest(due_at, happened_at) AS overdue_at
    FROM state
    WHERE kind IN ('scheduled', 'moved') AND due_at IS NOT NULL
)
SELECT instalment_id, arg_min(due_at, overdue_at) AS due_at, min(overdue_at) AS overdue_at
FROM overdue
WHERE (until IS NULL OR overdue_at < until) AND overdue_at < ${before}
GROUP BY instalment_id
