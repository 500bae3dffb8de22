WITH loans AS (
  SELECT loan_id,
         CAST(date_trunc('month', min(as_of_date)) AS DATE) AS vintage_month,
         CAST(date_trunc('month', min(CASE WHEN dpd_bucket >= 90 THEN as_of_date END)) AS DATE) AS default_month
  FROM {{loan_month_ingest}} m
  GROUP BY loan_id
), last AS (
  SELECT CAST(date_trunc('month', max(as_of_date)) AS DATE) AS last_month FROM {{loan_month_ingest}} m2
), sizes AS (
  SELECT vintage_month, count(*) AS n_loans,
         vintage_month = min(vintage_month) OVER () AS left_censored
  FROM loans GROUP BY vintage_month
), grid AS (
  SELECT s.vintage_month, s.left_censored, s.n_loans, CAST(g.mob AS INT) AS months_on_book
  FROM sizes s, last l,
       LATERAL (SELECT unnest(range(0, datediff('month', s.vintage_month, l.last_month) + 1)) AS mob) g
), defaults AS (
  SELECT vintage_month, CAST(datediff('month', vintage_month, default_month) AS INT) AS months_on_book,
         count(*) AS new_defaults
  FROM loans WHERE default_month IS NOT NULL GROUP BY ALL
), curve AS (
  SELECT g.vintage_month, g.left_censored, g.months_on_book, g.n_loans, coalesce(d.new_defaults, 0) AS new_defaults
  FROM grid g LEFT JOIN defaults d USING (vintage_month, months_on_book)
)
SELECT vintage_month, left_censored, months_on_book, n_loans, new_defaults,
       sum(new_defaults) OVER (PARTITION BY vintage_month ORDER BY months_on_book
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_defaults,
       cum_defaults / n_loans AS cum_default_rate
FROM curve
