WITH c AS (
  SELECT dataset_split,
         count(*) FILTER (WHERE champion_score > 0.5e0 AND bad_flag = 1) AS tp,
         count(*) FILTER (WHERE champion_score > 0.5e0 AND bad_flag = 0) AS fp,
         count(*) FILTER (WHERE NOT champion_score > 0.5e0 AND bad_flag = 0) AS tn,
         count(*) FILTER (WHERE NOT champion_score > 0.5e0 AND bad_flag = 1) AS fn, count(*) AS n
  FROM loan_book WHERE bad_flag IS NOT NULL AND champion_score IS NOT NULL GROUP BY 1
)
SELECT c.dataset_split, tp, fp, tn, fn, (tp + tn) / c.n AS accuracy, r.auc, 2 * r.auc - 1 AS gini, r.ks
FROM c LEFT JOIN {{_ranking_summary}} r ON c.dataset_split = r.dataset_split
