SELECT dataset_split, ks FROM {{_ranking_summary}} x
