WITH rows AS (
  SELECT dataset_split, loan_id, champion_score AS s, bad_flag AS y,
         row_number() OVER (PARTITION BY dataset_split ORDER BY champion_score DESC, loan_id ASC) AS rk,
         count(*) OVER (PARTITION BY dataset_split) AS n,
         sum(bad_flag) OVER (PARTITION BY dataset_split) AS n_pos
  FROM loan_book WHERE bad_flag IS NOT NULL AND champion_score IS NOT NULL
), f AS (SELECT unnest([0.01e0, 0.05e0, 0.10e0, 0.20e0]) AS top_frac),
k AS (
  SELECT DISTINCT dataset_split, n, n_pos, top_frac,
         CAST(greatest(1, ceil(top_frac * n)) AS BIGINT) AS k
  FROM rows, f
), t AS (
  SELECT k.dataset_split, k.top_frac, k.k, k.n, k.n_pos, sum(r.y) AS bad, min(r.s) AS threshold
  FROM k JOIN rows r ON r.dataset_split = k.dataset_split AND r.rk <= k.k
  GROUP BY 1, 2, 3, 4, 5
)
SELECT t.dataset_split, top_frac, top_frac * 100 AS top_pct, k, bad / k AS precision_at_top,
       bad / nullif(t.n_pos, 0) AS recall_at_top, threshold, t.n_pos / t.n AS base_rate,
       CASE WHEN t.n_pos > 0 THEN (bad / k) / (t.n_pos / t.n) END AS lift_vs_base_rate,
       s.pr_auc, CAST(t.n AS BIGINT) AS n, CAST(t.n_pos AS BIGINT) AS n_pos
FROM t LEFT JOIN {{_ranking_summary}} s ON t.dataset_split = s.dataset_split
