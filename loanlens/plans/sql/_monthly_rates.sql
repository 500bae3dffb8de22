SELECT CAST(date_trunc('month', written_date) AS DATE) AS month, count(*) AS n, count(bad_flag) AS n_labeled,
       avg(champion_score) AS pred_rate, avg(bad_flag) AS actual_rate
FROM loan_book GROUP BY 1
