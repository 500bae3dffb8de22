WITH rows AS (
  SELECT date_trunc('month', written_date) AS month, bad_flag AS y, segment, region_code, employment,
         regexp_replace(replace(lower(channel), '-', ''), '^\s+|\s+$', '', 'g') AS channel,
         CASE WHEN isfinite(champion_score) THEN champion_score END AS p, CASE WHEN isfinite(exposure) THEN exposure END AS w
  FROM loan_book WHERE dataset_split = 'test' AND bad_flag IS NOT NULL
), dimensions AS (
  SELECT 'all' AS dimension, NULL AS value, * FROM rows
  UNION ALL SELECT 'segment', segment, * FROM rows
  UNION ALL SELECT 'channel', channel, * FROM rows
  UNION ALL SELECT 'region_code', region_code, * FROM rows
  UNION ALL SELECT 'employment', employment, * FROM rows
), monthly AS (
  SELECT dimension, value, month, count(*) AS n, coalesce(sum(w), 0) AS exposure,
         sum(p * w) / nullif(sum(w) FILTER (p IS NOT NULL), 0) AS pred, sum(y * w) / nullif(sum(w), 0) AS act
  FROM dimensions GROUP BY ALL
), rated AS (
  SELECT *, round_even(n * act, 0) / n AS r, 1.959963984540054 AS z FROM monthly
), bounds AS (
  SELECT *, (r + z * z / (2 * n)) / (1 + z * z / n) AS centre,
         z * sqrt((r * (1 - r) + z * z / (4 * n)) / n) / (1 + z * z / n) AS half
  FROM rated
), errors AS (
  SELECT *, pred - act AS e, (pred BETWEEN greatest(0, centre - half) AND least(1, centre + half))::INT AS inside FROM bounds
)
SELECT dimension, value, sum(n)::BIGINT AS n, sum(exposure) AS exposure, count(e) AS n_months, avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse, avg(e) AS bias, avg(inside) FILTER (e IS NOT NULL) AS ci_coverage_rate
FROM errors GROUP BY dimension, value
