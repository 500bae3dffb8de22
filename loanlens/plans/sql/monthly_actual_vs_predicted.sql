SELECT month, n, pred_rate, actual_rate, 0.1e0 * actual_rate AS err_10pct_of_actual,
       actual_rate * 0.9e0 AS band_lower, actual_rate * 1.1e0 AS band_upper,
       CASE WHEN actual_rate IS NULL THEN NULL
            WHEN pred_rate >= actual_rate * 0.9e0 AND pred_rate <= actual_rate * 1.1e0 THEN 1 ELSE 0 END AS in_band
FROM {{_monthly_rates}} m
