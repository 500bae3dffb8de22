WITH s AS (
  SELECT *, balance / nullif(credit_limit, 0) AS u,
         CASE WHEN paid_amount / nullif(min_due, 0) IS NOT NULL THEN least(greatest(paid_amount / nullif(min_due, 0), 0e0), 1.2e0) END AS pr
  FROM {{statement_ingest}} curated
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) = 1
), w AS (
  SELECT statement_id, account_id, card_id, statement_date, default_next_3m,
    CASE WHEN count(u) OVER w3 = 3 THEN avg(u) OVER w3 END AS util_3m_avg,
    CASE WHEN count(u) OVER w6 = 6 THEN avg(u) OVER w6 END AS util_6m_avg,
    CASE WHEN count(u) OVER w6 = 6 THEN max(u) OVER w6 END AS util_6m_max,
    CASE WHEN count(pr) OVER w3 = 3 THEN avg(pr) OVER w3 END AS pay_3m_avg,
    CASE WHEN count(pr) OVER w6 = 6 THEN avg(pr) OVER w6 END AS pay_6m_avg,
    CASE WHEN count(pr) OVER w6 = 6 THEN min(pr) OVER w6 END AS pay_6m_min,
    CASE WHEN count(pr) OVER w6 = 6 THEN stddev_samp(pr) OVER w6 END AS pay_6m_std,
    CASE WHEN count(missed_payment) OVER w6 = 6 THEN CAST(sum(missed_payment) OVER w6 AS DOUBLE) END AS miss_6m_sum,
    CASE WHEN count(dpd_bucket) OVER w6 = 6 THEN max(CASE WHEN dpd_bucket >= 30 THEN 1e0 ELSE 0e0 END) OVER w6 END AS any_dpd30_6m
  FROM s
  WINDOW w3 AS (PARTITION BY card_id ORDER BY statement_date, statement_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY card_id ORDER BY statement_date, statement_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
), f AS (
  SELECT *, util_3m_avg - util_6m_avg AS util_trend FROM w
  WHERE util_3m_avg IS NOT NULL AND util_6m_avg IS NOT NULL AND util_6m_max IS NOT NULL
    AND pay_3m_avg IS NOT NULL AND pay_6m_avg IS NOT NULL AND pay_6m_min IS NOT NULL
    AND pay_6m_std IS NOT NULL AND miss_6m_sum IS NOT NULL AND any_dpd30_6m IS NOT NULL
)
SELECT statement_id, account_id, card_id, statement_date, util_3m_avg, util_6m_avg, util_6m_max,
       pay_3m_avg, pay_6m_avg, pay_6m_min, pay_6m_std, miss_6m_sum, any_dpd30_6m, util_trend,
       CASE WHEN (util_6m_max >= 0.95e0 AND pay_3m_avg <= 0.65e0) OR miss_6m_sum >= 2
                 OR any_dpd30_6m = 1 OR util_trend >= 0.12e0 THEN 1 ELSE 0 END AS alert,
       default_next_3m
FROM f
