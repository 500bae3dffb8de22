SELECT month, actual_rate, pred_rate, 0.1e0 * actual_rate AS half_width,
       actual_rate - 0.1e0 * actual_rate AS lower, actual_rate + 0.1e0 * actual_rate AS upper,
       pred_rate >= actual_rate - 0.1e0 * actual_rate AND pred_rate <= actual_rate + 0.1e0 * actual_rate AS inside
FROM {{_monthly_rates}} m WHERE n_labeled > 0
