WITH m AS (SELECT * FROM {{monthly_backtest}} x)
SELECT strftime(month, '%Y-%m') AS month, n, n_labeled,
       coalesce(printf('%.2f', pred_bad_rate * 100) || '%', '') AS pred_bad_rate,
       coalesce(printf('%.2f', actual_bad_rate * 100) || '%', '') AS actual_bad_rate,
       coalesce(printf('%.2f', error * 100) || '%', '') AS error
FROM m
