WITH m AS (
  SELECT CAST(date_trunc('month', written_date) AS DATE) AS month, avg(champion_score) AS p, avg(bad_flag) AS a
  FROM loan_book WHERE dataset_split = 'test' AND bad_flag IS NOT NULL GROUP BY 1
), k AS (
  SELECT count(a) AS n_months, avg(abs(p - a)) AS mae, sqrt(avg((p - a) ^ 2)) AS rmse, avg(p - a) AS bias FROM m
)
SELECT 'test' AS kpi_scope, 'unweighted' AS weighting, n_months, mae, rmse, bias,
       CASE WHEN bias IS NULL THEN NULL WHEN abs(bias) < 0.0005e0 THEN 'neutral'
            WHEN bias > 0 THEN 'over' ELSE 'under' END AS bias_verdict
FROM k
