SELECT dataset_split, CAST(NULL AS DOUBLE) AS threshold, 0e0 AS fpr, 0e0 AS tpr
FROM (SELECT DISTINCT dataset_split FROM loan_book WHERE bad_flag IS NOT NULL AND champion_score IS NOT NULL)
UNION ALL
SELECT dataset_split, s, fp / nullif(N, 0), tp / nullif(P, 0) FROM {{_ranked_splits}} r
