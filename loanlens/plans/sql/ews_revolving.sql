SELECT statement_date, count(DISTINCT account_id) AS n_accounts, count(DISTINCT card_id) AS n_cards,
       count(*) AS n_rows, avg(alert) AS alert_rate, avg(default_next_3m) AS default_rate
FROM {{_rev_flags_curated}} f
GROUP BY statement_date
