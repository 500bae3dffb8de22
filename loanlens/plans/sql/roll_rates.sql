WITH s AS (
  SELECT card_id, statement_id, statement_date, dpd_bucket,
         regexp_replace(lower(trim(product)), '[^a-z]', '', 'g') AS p
  FROM {{statement_ingest}} c
), pairs AS (
  SELECT upper(substr(p, 1, 1)) || substr(p, 2) AS product,
         lag(dpd_bucket) OVER w AS from_bucket, dpd_bucket AS to_bucket,
         lag(statement_date) OVER w AS prev_date, statement_date
  FROM s
  WINDOW w AS (PARTITION BY card_id ORDER BY statement_date, statement_id)
), counts AS (
  SELECT product, from_bucket, to_bucket, count(*) AS n
  FROM pairs
  WHERE from_bucket IS NOT NULL
    AND date_trunc('month', prev_date) + INTERVAL 1 MONTH = date_trunc('month', statement_date)
  GROUP BY product, from_bucket, to_bucket
)
SELECT product, from_bucket, to_bucket, n,
       sum(n) OVER (PARTITION BY product, from_bucket) AS n_from,
       n / sum(n) OVER (PARTITION BY product, from_bucket) AS share
FROM counts
