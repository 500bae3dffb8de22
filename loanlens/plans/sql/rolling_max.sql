WITH s AS (
  SELECT *, balance / nullif(credit_limit, 0) AS x FROM card_statements
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) = 1
)
SELECT statement_id, card_id, statement_date,
       CASE WHEN count(x) OVER f = 6 THEN max(x) OVER f END AS util_6m_max
FROM s
WINDOW f AS (PARTITION BY card_id ORDER BY statement_date, statement_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
