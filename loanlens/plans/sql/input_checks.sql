WITH a AS (
  SELECT count(*) FILTER (WHERE bad_flag IS NOT NULL AND bad_flag NOT IN (0, 1)) AS label_domain,
         count(*) FILTER (WHERE bad_flag IS NOT NULL) AS n_lab,
         count(*) FILTER (WHERE bad_flag = 1) AS n_pos,
         count(*) FILTER (WHERE bad_flag IS NOT NULL AND (bureau_score IS NULL OR isnan(bureau_score)
            OR dti IS NULL OR isnan(dti) OR income IS NULL OR isnan(income) OR revolving_util IS NULL
            OR isnan(revolving_util) OR age_months IS NULL OR inquiries_6m IS NULL
            OR delinquencies_24m IS NULL OR apr IS NULL OR isnan(apr))) AS incomplete
  FROM loan_book
), c AS (
  SELECT 'required_columns' AS "check", CAST(0 AS BIGINT) AS failing FROM a
  UNION ALL SELECT 'label_domain', label_domain FROM a
  UNION ALL SELECT 'non_empty', CASE WHEN n_lab = 0 THEN 1 ELSE 0 END FROM a
  UNION ALL SELECT 'has_positives', CASE WHEN n_pos = 0 THEN 1 ELSE 0 END FROM a
  UNION ALL SELECT 'complete_rows', incomplete FROM a
)
SELECT "check", CAST(failing AS BIGINT) AS failing, failing = 0 AS passed FROM c
