SELECT loan_id, dataset_split, bureau_score, dti, income, revolving_util, age_months, inquiries_6m,
       delinquencies_24m, apr, bad_flag
FROM loan_book
WHERE bad_flag IS NOT NULL AND bureau_score IS NOT NULL AND NOT isnan(bureau_score)
  AND dti IS NOT NULL AND NOT isnan(dti) AND income IS NOT NULL AND NOT isnan(income)
  AND revolving_util IS NOT NULL AND NOT isnan(revolving_util) AND age_months IS NOT NULL
  AND inquiries_6m IS NOT NULL AND delinquencies_24m IS NOT NULL AND apr IS NOT NULL AND NOT isnan(apr)
