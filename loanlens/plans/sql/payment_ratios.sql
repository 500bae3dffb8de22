WITH s AS (
  SELECT * FROM card_statements
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) = 1
), l AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
)
SELECT 'card' AS source, statement_id AS id,
       balance / nullif(credit_limit, 0) AS utilization,
       CASE WHEN paid_amount / nullif(min_due, 0) IS NOT NULL THEN least(greatest(paid_amount / nullif(min_due, 0), 0e0), 1.2e0) END AS payment_ratio,
       CAST(NULL AS DOUBLE) AS pay_ratio, CAST(NULL AS DOUBLE) AS shortfall_ratio
FROM s
UNION ALL
SELECT 'loan', record_id, NULL, NULL,
       CASE WHEN actual_pmt / nullif(sched_pmt, 0) IS NOT NULL THEN least(greatest(actual_pmt / nullif(sched_pmt, 0), 0e0), 1.2e0) END,
       CASE WHEN (sched_pmt - actual_pmt) / nullif(sched_pmt, 0) IS NOT NULL THEN least(greatest((sched_pmt - actual_pmt) / nullif(sched_pmt, 0), 0e0), 1e0) END
FROM l
