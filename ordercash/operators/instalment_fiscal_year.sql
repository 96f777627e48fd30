-- Fiscal year of every instalment.
SELECT instalment_id, CAST(CASE WHEN due_at IS NULL THEN NULL
            WHEN starts_at IS NOT NULL AND starts_at < due_at THEN year(starts_at)
            ELSE year(due_at) END AS INTEGER) AS fiscal_year FROM instalment
