WITH l AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
), w AS (
  SELECT record_id, loan_id, as_of_date, dpd_bucket,
         lag(dpd_bucket) OVER (PARTITION BY loan_id ORDER BY as_of_date, record_id) AS dpd_lag1
  FROM l
)
SELECT *, CASE WHEN dpd_bucket > dpd_lag1 THEN 1 ELSE 0 END AS dpd_worsened FROM w
