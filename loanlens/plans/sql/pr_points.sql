SELECT dataset_split, s AS threshold, tp / (tp + fp) AS precision, tp / nullif(P, 0) AS recall
FROM {{_ranked_splits}} r
UNION ALL
SELECT dataset_split, NULL, 1e0, 0e0
FROM (SELECT DISTINCT dataset_split FROM loan_book WHERE bad_flag IS NOT NULL AND champion_score IS NOT NULL)
