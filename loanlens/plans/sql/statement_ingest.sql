WITH latest AS (
  SELECT * FROM card_statements
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) = 1
)
SELECT * FROM latest
WHERE NOT (coalesce(min_due < 0, false)
           OR coalesce(credit_limit < 0, false)
           OR missed_payment IS NULL OR missed_payment NOT IN (0, 1)
           OR dpd_bucket IS NULL OR dpd_bucket NOT IN (0, 30, 60, 90)
           OR (default_next_3m IS NOT NULL AND default_next_3m NOT IN (0, 1)))
