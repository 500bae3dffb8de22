SELECT loan_id, dataset_split, CAST(date_trunc('month', written_date) AS DATE) AS month,
       CAST(CASE WHEN isfinite(CAST(bad_flag AS DOUBLE)) THEN bad_flag END AS INT) AS y,
       CASE WHEN isfinite(champion_score) THEN champion_score END AS p
FROM loan_book
