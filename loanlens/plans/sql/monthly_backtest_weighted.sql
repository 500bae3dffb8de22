WITH m AS (
  SELECT CAST(date_trunc('month', written_date) AS DATE) AS month, count(*) AS n,
    sum(CASE WHEN isfinite(champion_score) AND isfinite(exposure) THEN champion_score * exposure END)
      / nullif(sum(CASE WHEN isfinite(champion_score) AND isfinite(exposure) THEN exposure END), 0) AS p,
    sum(CASE WHEN bad_flag IS NOT NULL AND isfinite(exposure) THEN bad_flag * exposure END)
      / nullif(sum(CASE WHEN bad_flag IS NOT NULL AND isfinite(exposure) THEN exposure END), 0) AS a
  FROM loan_book GROUP BY 1
)
SELECT month, n, p AS pred_bad_rate, a AS actual_bad_rate, p - a AS error, abs(p - a) AS abs_error FROM m
