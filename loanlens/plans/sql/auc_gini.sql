SELECT dataset_split, n, n_pos, auc, 2 * auc - 1 AS gini FROM {{_ranking_summary}} x
