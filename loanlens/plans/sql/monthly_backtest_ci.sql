WITH g AS (
  SELECT CAST(date_trunc('month', written_date) AS DATE) AS month, count(*) AS n_all, count(bad_flag) AS n_lab,
         avg(champion_score) AS p_all, avg(champion_score) FILTER (WHERE bad_flag IS NOT NULL) AS p_lab,
         avg(bad_flag) AS a
  FROM loan_book GROUP BY 1
), m AS (
  SELECT month, CASE WHEN n_lab > 0 THEN n_lab ELSE n_all END AS n,
         CASE WHEN n_lab > 0 THEN p_lab ELSE p_all END AS p, a FROM g
), w AS (
  SELECT *, round_even(n * a, 0) / n AS r, 1.959963984540054e0 AS z FROM m
), c AS (
  SELECT *, (r + z * z / (2 * n)) / (1 + z * z / n) AS centre,
         z * sqrt((r * (1 - r) + z * z / (4 * n)) / n) / (1 + z * z / n) AS half,
         sqrt(a * (1 - a) / n) AS se
  FROM w
), b AS (
  SELECT *, CASE WHEN a IS NOT NULL THEN greatest(0e0, centre - half) END AS lo,
            CASE WHEN a IS NOT NULL THEN least(1e0, centre + half) END AS hi FROM c
)
SELECT month, CAST(n AS BIGINT) AS n, p AS pred_bad_rate, a AS actual_bad_rate, p - a AS error, abs(p - a) AS abs_error,
       lo AS actual_ci_lower, hi AS actual_ci_upper, hi - lo AS actual_ci_width,
       CASE WHEN p >= lo AND p <= hi THEN 1 ELSE 0 END AS pred_in_actual_ci,
       se AS binom_se, CASE WHEN se > 0 THEN (p - a) / se END AS error_z
FROM b
