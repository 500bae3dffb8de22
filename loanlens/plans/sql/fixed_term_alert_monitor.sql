SELECT as_of_date, count(DISTINCT loan_id) AS n_loans, avg(alert) AS alert_rate,
       avg(default_next_6m) AS default_rate
FROM {{fixed_term_alert_flags}} f
GROUP BY as_of_date
