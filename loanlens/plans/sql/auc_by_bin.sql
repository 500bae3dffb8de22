WITH o AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS rk, count(*) OVER () AS n FROM (SELECT apr AS v FROM offers WHERE apr IS NOT NULL AND take_up IS NOT NULL)),
q AS (SELECT unnest(range(0, 10 + 1)) AS i),
pos AS (SELECT i, (i * (n - 1)) // 10 AS lo, (i * (n - 1)) % 10 AS rem FROM q, (SELECT max(n) AS n FROM o)),
e AS (
  SELECT DISTINCT CASE WHEN rem = 0 THEN a.v ELSE a.v + (rem / 10e0) * (b.v - a.v) END AS edge
  FROM pos JOIN o a ON a.rk = pos.lo LEFT JOIN o b ON b.rk = pos.lo + 1
),
el AS (SELECT list(edge ORDER BY edge) AS edges FROM e),
lab AS (SELECT * FROM offers WHERE take_up IS NOT NULL),
binned AS (
  SELECT lab.*, CAST(len(list_filter(edges[2:len(edges) - 1], lambda t: t < apr)) AS INT) AS bin
  FROM lab, el WHERE apr IS NOT NULL
), st AS (
  SELECT bin, p_hat AS s, count(*) FILTER (WHERE take_up = 1) AS pos, count(*) FILTER (WHERE take_up <> 1) AS neg
  FROM binned GROUP BY 1, 2
  UNION ALL
  SELECT -1, p_hat, count(*) FILTER (WHERE take_up = 1), count(*) FILTER (WHERE take_up <> 1) FROM lab GROUP BY 2
), r AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY bin) AS tot_pos, sum(neg) OVER (PARTITION BY bin) AS tot_neg
  FROM st WINDOW w AS (PARTITION BY bin ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), a AS (
  SELECT bin, CAST(max(tot_pos) + max(tot_neg) AS BIGINT) AS count, max(tot_pos) / (max(tot_pos) + max(tot_neg)) AS event_rate,
         CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0 THEN sum(neg * (tp - pos + pos / 2e0)) / (max(tot_pos) * max(tot_neg)) END AS auc
  FROM r GROUP BY bin
)
SELECT CASE WHEN bin = -1 THEN 'GLOBAL' ELSE CAST(bin AS VARCHAR) END AS bin,
       CASE WHEN bin >= 0 THEN edges[bin + 1] END AS lower,
       CASE WHEN bin >= 0 THEN edges[least(bin + 2, len(edges))] END AS upper,
       count, event_rate, auc, 2 * auc - 1 AS gini
FROM a, el
