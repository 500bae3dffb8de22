SELECT as_of_date, count(DISTINCT loan_id) AS n_accounts, count(*) AS n_rows, avg(alert) AS alert_rate,
       avg(default_next_6m) AS default_rate
FROM {{_fixed_flags_curated}} f
GROUP BY as_of_date
