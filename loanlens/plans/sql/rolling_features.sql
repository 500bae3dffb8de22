WITH s AS (
  SELECT *, balance / nullif(credit_limit, 0) AS u FROM card_statements
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) = 1
), w AS (
  SELECT statement_id, card_id, statement_date,
         count(u) OVER f AS n, avg(u) OVER f AS m, sum(u) OVER f AS s, min(u) OVER f AS lo,
         max(u) OVER f AS hi, stddev_samp(u) OVER f AS sd,
         max(CASE WHEN u >= 0.9e0 THEN 1e0 ELSE 0e0 END) OVER f AS ge
  FROM s
  WINDOW f AS (PARTITION BY card_id ORDER BY statement_date, statement_id
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT statement_id, card_id, statement_date,
       CASE WHEN n >= 2 THEN m END AS util_mean3, CASE WHEN n >= 2 THEN s END AS util_sum3,
       CASE WHEN n >= 2 THEN lo END AS util_min3, CASE WHEN n >= 2 THEN hi END AS util_max3,
       CASE WHEN n >= 2 THEN sd END AS util_std3, CASE WHEN n >= 2 THEN ge END AS util_any_ge_09
FROM w
