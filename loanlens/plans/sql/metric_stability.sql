WITH t AS (
  SELECT CAST(date_trunc('month', written_date) AS DATE) AS month, champion_score AS p, bad_flag AS y
  FROM loan_book WHERE dataset_split = 'test' AND bad_flag IS NOT NULL AND champion_score IS NOT NULL
), st AS (
  SELECT month, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM t GROUP BY 1, 2
), r AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY month) AS tot_pos, sum(neg) OVER (PARTITION BY month) AS tot_neg
  FROM st WINDOW w AS (PARTITION BY month ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m AS (
  SELECT month, CAST(max(tot_pos) + max(tot_neg) AS BIGINT) AS n, CAST(max(tot_pos) AS BIGINT) AS n_pos,
         CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0 THEN sum(neg * (tp - pos + pos / 2e0)) / (max(tot_pos) * max(tot_neg)) END AS auc,
         CASE WHEN max(tot_pos) > 0 THEN sum(pos * tp / (tp + fp)) / max(tot_pos) END AS pr_auc
  FROM r GROUP BY 1
)
SELECT m.month, n, n_pos, auc, pr_auc, b.brier
FROM m JOIN (SELECT month, avg((p - y) ^ 2) AS brier FROM t GROUP BY 1) b ON m.month = b.month
