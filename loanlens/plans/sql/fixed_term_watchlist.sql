WITH f AS (SELECT * FROM {{fixed_term_alert_flags}} x),
latest AS (SELECT * FROM f WHERE as_of_date = (SELECT max(as_of_date) FROM f))
SELECT CAST(row_number() OVER (ORDER BY alert DESC, dpd_bucket DESC, shortfall_3m_avg DESC,
                               miss_6m_sum DESC, loan_id, record_id) AS INT) AS rank,
       loan_id, record_id, as_of_date, alert, dpd_bucket, shortfall_3m_avg, miss_6m_sum,
       any_dpd30_6m, dpd_worsened
FROM latest
ORDER BY rank
LIMIT 25
