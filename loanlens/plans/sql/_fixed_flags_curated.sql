WITH l AS (
  SELECT *, CASE WHEN (sched_pmt - actual_pmt) / nullif(sched_pmt, 0) IS NOT NULL THEN least(greatest((sched_pmt - actual_pmt) / nullif(sched_pmt, 0), 0e0), 1e0) END AS sf
  FROM {{loan_month_ingest}} curated
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
), w AS (
  SELECT record_id, loan_id, as_of_date, dpd_bucket, default_next_6m,
    CASE WHEN count(sf) OVER w3 = 3 THEN avg(sf) OVER w3 END AS shortfall_3m_avg,
    CASE WHEN count(sf) OVER w6 = 6 THEN avg(sf) OVER w6 END AS shortfall_6m_avg,
    CASE WHEN count(sf) OVER w6 = 6 THEN stddev_samp(sf) OVER w6 END AS shortfall_6m_std,
    CASE WHEN count(missed_payment) OVER w3 = 3 THEN CAST(sum(missed_payment) OVER w3 AS DOUBLE) END AS miss_3m_sum,
    CASE WHEN count(missed_payment) OVER w6 = 6 THEN CAST(sum(missed_payment) OVER w6 AS DOUBLE) END AS miss_6m_sum,
    CASE WHEN count(dpd_bucket) OVER w6 = 6 THEN max(CASE WHEN dpd_bucket >= 30 THEN 1e0 ELSE 0e0 END) OVER w6 END AS any_dpd30_6m,
    CASE WHEN count(dpd_bucket) OVER w12 = 12 THEN max(CASE WHEN dpd_bucket >= 60 THEN 1e0 ELSE 0e0 END) OVER w12 END AS any_dpd60_12m,
    lag(dpd_bucket) OVER w AS dpd_lag1
  FROM l
  WINDOW w AS (PARTITION BY loan_id ORDER BY as_of_date, record_id),
         w3 AS (PARTITION BY loan_id ORDER BY as_of_date, record_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY loan_id ORDER BY as_of_date, record_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
         w12 AS (PARTITION BY loan_id ORDER BY as_of_date, record_id ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), f AS (
  SELECT *, CASE WHEN dpd_bucket > dpd_lag1 THEN 1 ELSE 0 END AS dpd_worsened FROM w
  WHERE shortfall_3m_avg IS NOT NULL AND shortfall_6m_avg IS NOT NULL AND shortfall_6m_std IS NOT NULL
    AND miss_3m_sum IS NOT NULL AND miss_6m_sum IS NOT NULL AND any_dpd30_6m IS NOT NULL
    AND any_dpd60_12m IS NOT NULL AND dpd_lag1 IS NOT NULL
)
SELECT record_id, loan_id, as_of_date, dpd_bucket, shortfall_3m_avg, shortfall_6m_avg, shortfall_6m_std,
       miss_3m_sum, miss_6m_sum, any_dpd30_6m, any_dpd60_12m, dpd_lag1, dpd_worsened,
       CASE WHEN any_dpd30_6m = 1 OR miss_6m_sum >= 2 OR shortfall_3m_avg >= 0.35e0 OR dpd_worsened = 1
            THEN 1 ELSE 0 END AS alert,
       default_next_6m
FROM f
