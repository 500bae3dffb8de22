SELECT dataset_split, pr_auc FROM {{_ranking_summary}} x
