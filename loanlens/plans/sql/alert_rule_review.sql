WITH x AS (
  SELECT 'revolving' AS portfolio, default_next_3m AS y, alert = 1 AS hit,
         {'util_pay': util_6m_max >= 0.95e0 AND pay_3m_avg <= 0.65e0, 'missed': miss_6m_sum >= 2, 'dpd30': any_dpd30_6m = 1,
          'util_trend': util_trend >= 0.12e0, 'shortfall': false, 'worsened': false} AS t
  FROM {{revolving_alert_flags}} f WHERE default_next_3m IS NOT NULL
  UNION ALL
  SELECT 'fixed_term', default_next_6m, alert = 1,
         {'util_pay': false, 'missed': miss_6m_sum >= 2, 'dpd30': any_dpd30_6m = 1, 'util_trend': false,
          'shortfall': shortfall_3m_avg >= 0.35e0, 'worsened': dpd_worsened = 1}
  FROM {{fixed_term_alert_flags}} f WHERE default_next_6m IS NOT NULL
), l AS (
  SELECT portfolio, y, unnest(['util_pay', 'missed', 'dpd30', 'util_trend', 'shortfall', 'worsened', 'any']) AS rule,
         unnest([t.util_pay, t.missed, t.dpd30, t.util_trend, t.shortfall, t.worsened, hit]) AS hit,
         t.util_pay::INT + t.missed::INT + t.dpd30::INT + t.util_trend::INT + t.shortfall::INT + t.worsened::INT AS fired
  FROM x
), c AS (
  SELECT portfolio, rule, count(*) AS n_rows, count(*) FILTER (y = 1) AS n_defaults, count(*) FILTER (hit) AS n_alerts,
         count(*) FILTER (hit AND y = 1) AS n_caught, count(*) FILTER (hit AND fired = 1) AS n_alone
  FROM l
  WHERE rule NOT IN (CASE portfolio WHEN 'revolving' THEN 'shortfall' ELSE 'util_pay' END, CASE portfolio WHEN 'revolving' THEN 'worsened' ELSE 'util_trend' END)
  GROUP BY portfolio, rule
)
SELECT *, n_caught / nullif(n_alerts, 0) AS "precision", n_caught / nullif(n_defaults, 0) AS recall,
       (n_caught / nullif(n_alerts, 0)) / nullif(n_defaults / nullif(n_rows, 0), 0) AS lift
FROM c
