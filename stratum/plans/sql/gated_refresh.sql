-- The check report of a gated refresh: the silver checks always, the wide
-- checks only when no silver check errs, the gold checks only when no silver
-- or wide check errs. Placeholders: {silver} {wide} {gold}
WITH silver_report AS (
    SELECT 'silver' AS layer, * FROM ({silver})
), wide_report AS (
    SELECT 'wide' AS layer, * FROM ({wide})
    WHERE NOT EXISTS (SELECT 1 FROM silver_report WHERE status = 'error')
), gold_report AS (
    SELECT 'gold' AS layer, * FROM ({gold})
    WHERE NOT EXISTS (SELECT 1 FROM silver_report WHERE status = 'error')
      AND NOT EXISTS (SELECT 1 FROM wide_report WHERE status = 'error')
)
SELECT * FROM silver_report
UNION ALL SELECT * FROM wide_report
UNION ALL SELECT * FROM gold_report
