WITH rows AS (
  SELECT loan_id, CAST(date_trunc('month', written_date) AS DATE) AS month, bad_flag AS y, 'champion' AS model, champion_score AS s
  FROM loan_book WHERE dataset_split = 'test' AND bad_flag IS NOT NULL AND challenger_score IS NOT NULL
  UNION ALL
  SELECT loan_id, CAST(date_trunc('month', written_date) AS DATE), bad_flag, 'challenger', challenger_score
  FROM loan_book WHERE dataset_split = 'test' AND bad_flag IS NOT NULL AND challenger_score IS NOT NULL
), mo AS (
  SELECT model, month, avg(s) - avg(y) AS e FROM rows GROUP BY 1, 2
), fc AS (SELECT model, avg(abs(e)) AS monthly_mae, avg(e) AS monthly_bias FROM mo GROUP BY 1),
st AS (SELECT model, s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM rows GROUP BY 1, 2),
r AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM st WINDOW w AS (PARTITION BY model ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), rk AS (
  SELECT model, CAST(max(P) + max(N) AS BIGINT) AS n,
         2 * sum(neg * (tp - pos + pos / 2e0)) / (max(P) * max(N)) - 1 AS gini,
         sum(pos * tp / (tp + fp)) / max(P) AS pr_auc
  FROM r GROUP BY 1
), br AS (SELECT model, avg((s - y) ^ 2) AS brier FROM rows GROUP BY 1),
a AS (SELECT rk.model, n, monthly_mae, monthly_bias, brier, gini, pr_auc FROM rk JOIN fc USING (model) JOIN br USING (model))
SELECT *, CAST(row_number() OVER (ORDER BY monthly_mae, abs(monthly_bias), brier, gini DESC, pr_auc DESC, model) AS INT) AS rank
FROM a
