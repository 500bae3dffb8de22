SELECT avg(abs(pred_rate - actual_rate)) AS mae, sqrt(avg((pred_rate - actual_rate) ^ 2)) AS rmse,
       avg(pred_rate - actual_rate) AS bias, count(pred_rate - actual_rate) AS n_months
FROM {{_monthly_rates}} m
