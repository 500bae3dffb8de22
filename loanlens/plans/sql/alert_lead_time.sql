WITH r AS (
  SELECT f.card_id, f.statement_date, f.statement_id, f.alert, s.dpd_bucket,
         row_number() OVER w AS place, count(*) OVER (PARTITION BY f.card_id) AS n, sum(1 - f.alert) OVER w AS quiet
  FROM {{revolving_alert_flags}} f
  JOIN (SELECT * FROM card_statements QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) = 1) s USING (statement_id)
  WINDOW w AS (PARTITION BY f.card_id ORDER BY f.statement_date, f.statement_id)
), e AS (
  SELECT card_id, quiet, min(statement_date) AS start_date, max(statement_date) AS end_date, count(*) AS n_rows,
         CAST(min(place) = 1 AS INT) AS start_unknown, CAST(max(place) = any_value(n) AS INT) AS is_open,
         min(statement_date) FILTER (dpd_bucket >= 90) AS first_90_date
  FROM r WHERE alert = 1 GROUP BY card_id, quiet
)
SELECT card_id, CAST(row_number() OVER (PARTITION BY card_id ORDER BY quiet) AS INT) AS episode, start_date, end_date, n_rows, start_unknown, is_open,
       first_90_date, CAST(datediff('month', start_date, first_90_date) AS INT) AS lead_months
FROM e
