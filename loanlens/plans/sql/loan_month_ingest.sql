WITH latest AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
)
SELECT * FROM latest
WHERE NOT (coalesce(principal < 0, false) OR coalesce(sched_pmt < 0, false)
           OR coalesce(actual_pmt < 0, false)
           OR term IS NULL OR term NOT IN (24, 36, 48)
           OR missed_payment IS NULL OR missed_payment NOT IN (0, 1)
           OR dpd_bucket IS NULL OR dpd_bucket NOT IN (0, 30, 60, 90)
           OR (default_next_6m IS NOT NULL AND default_next_6m NOT IN (0, 1)))
