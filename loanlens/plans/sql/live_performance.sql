WITH c AS (
  SELECT prediction AS p, target AS y FROM applications
  WHERE cohort = 'current' AND target IS NOT NULL
), st AS (
  SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM c GROUP BY 1
), r AS (
  SELECT *, sum(pos) OVER (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(pos) OVER () AS tot_pos, sum(neg) OVER () AS tot_neg FROM st
), a AS (
  SELECT CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0 THEN sum(neg * (tp - pos + pos / 2e0)) / (max(tot_pos) * max(tot_neg)) END AS auc FROM r
)
SELECT (SELECT count(*) FROM c) AS n, (SELECT count(*) FILTER (WHERE y = 1) FROM c) AS n_pos, a.auc,
       (SELECT avg((p - y) ^ 2) FROM c) AS brier, (SELECT avg(y) FROM c) AS bad_rate
FROM a
