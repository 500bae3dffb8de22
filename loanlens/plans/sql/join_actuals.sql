SELECT month, n, pred_rate, n_labeled, actual_rate FROM {{_monthly_rates}} m
