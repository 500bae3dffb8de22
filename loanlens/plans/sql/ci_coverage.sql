WITH m AS (SELECT * FROM {{monthly_backtest_ci}} x)
SELECT count(*) AS n_months, avg(pred_in_actual_ci) AS ci_coverage_rate,
       count(actual_bad_rate) AS n_labelled_months,
       avg(pred_in_actual_ci) FILTER (WHERE actual_bad_rate IS NOT NULL) AS ci_coverage_labelled
FROM m
