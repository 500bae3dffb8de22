WITH s AS (
  SELECT *, balance / nullif(credit_limit, 0) AS u FROM card_statements
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) = 1
)
SELECT statement_id, card_id, statement_date,
       CASE WHEN count(u) OVER w3 = 3 THEN avg(u) OVER w3 END
         - CASE WHEN count(u) OVER w6 = 6 THEN avg(u) OVER w6 END AS util_trend
FROM s
WINDOW w3 AS (PARTITION BY card_id ORDER BY statement_date, statement_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w6 AS (PARTITION BY card_id ORDER BY statement_date, statement_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
