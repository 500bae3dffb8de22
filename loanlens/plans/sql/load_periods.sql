WITH a AS (SELECT * FROM applications WHERE cohort IN ('baseline', 'current')),
cols AS (
  SELECT cohort, 'applied_date' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE applied_date IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nonfinite FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'bureau_score', count(*), count(*) FILTER (WHERE bureau_score IS NULL OR NOT isfinite(bureau_score)), count(*) FILTER (WHERE NOT isfinite(bureau_score)) FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'revolving_util', count(*), count(*) FILTER (WHERE revolving_util IS NULL OR NOT isfinite(revolving_util)), count(*) FILTER (WHERE NOT isfinite(revolving_util)) FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'income', count(*), count(*) FILTER (WHERE income IS NULL OR NOT isfinite(income)), count(*) FILTER (WHERE NOT isfinite(income)) FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'dti', count(*), count(*) FILTER (WHERE dti IS NULL OR NOT isfinite(dti)), count(*) FILTER (WHERE NOT isfinite(dti)) FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'age_months', count(*), count(*) FILTER (WHERE age_months IS NULL), 0 FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'inquiries_6m', count(*), count(*) FILTER (WHERE inquiries_6m IS NULL), 0 FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'region_code', count(*), count(*) FILTER (WHERE region_code IS NULL), 0 FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'employment', count(*), count(*) FILTER (WHERE employment IS NULL), 0 FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'housing', count(*), count(*) FILTER (WHERE housing IS NULL), 0 FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'prediction', count(*), count(*) FILTER (WHERE prediction IS NULL OR NOT isfinite(prediction)), count(*) FILTER (WHERE NOT isfinite(prediction)) FROM a GROUP BY 1
  UNION ALL SELECT cohort, 'target', count(*), count(*) FILTER (WHERE target IS NULL), 0 FROM a GROUP BY 1
)
SELECT cohort, "column", n_rows, n_null, CAST(n_nonfinite AS BIGINT) AS n_nonfinite FROM cols
