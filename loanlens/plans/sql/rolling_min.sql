WITH s AS (
  SELECT *, CASE WHEN paid_amount / nullif(min_due, 0) IS NOT NULL THEN least(greatest(paid_amount / nullif(min_due, 0), 0e0), 1.2e0) END AS x FROM card_statements
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) = 1
)
SELECT statement_id, card_id, statement_date,
       CASE WHEN count(x) OVER f = 6 THEN min(x) OVER f END AS pay_6m_min
FROM s
WINDOW f AS (PARTITION BY card_id ORDER BY statement_date, statement_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
