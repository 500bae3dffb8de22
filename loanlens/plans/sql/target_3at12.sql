WITH curated AS (
  SELECT loan_id, dpd_bucket, year(as_of_date) * 12 + month(as_of_date) AS m FROM {{loan_month_ingest}}
), placed AS (
  SELECT *, m - min(m) OVER (PARTITION BY loan_id) + 1 AS number, min(m) OVER () AS from_m, max(m) OVER () AS to_m FROM curated
), loans AS (
  SELECT loan_id, min(m) AS first_m, any_value(from_m) AS from_m, any_value(to_m) AS to_m,
         max(dpd_bucket) FILTER (number <= 12) AS worst_dpd_12m, min(number) FILTER (dpd_bucket >= 90) AS first_90_month
  FROM placed GROUP BY loan_id
)
SELECT loan_id, make_date(((first_m - 1) // 12)::INT, ((first_m - 1) % 12 + 1)::INT, 1) AS first_month,
       (first_m = from_m)::INT AS left_censored, worst_dpd_12m, first_90_month::INT AS first_90_month,
       CASE WHEN first_m = from_m THEN NULL WHEN first_90_month <= 12 THEN 1 WHEN to_m - first_m + 1 >= 12 THEN 0 END AS bad_flag
FROM loans
