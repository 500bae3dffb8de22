SELECT loan_id, dataset_split, written_date, champion_score,
       CASE WHEN dataset_split = 'immature' THEN NULL ELSE bad_flag END AS bad_flag
FROM loan_book WHERE dataset_split IN ('train', 'test', 'immature')
