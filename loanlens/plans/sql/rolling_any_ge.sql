WITH s AS (
  SELECT *, dpd_bucket AS x FROM card_statements
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) = 1
)
SELECT statement_id, card_id, statement_date,
       CASE WHEN count(x) OVER f = 6 THEN max(CASE WHEN x >= 30 THEN 1e0 ELSE 0e0 END) OVER f END AS any_dpd30_6m
FROM s
WINDOW f AS (PARTITION BY card_id ORDER BY statement_date, statement_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
