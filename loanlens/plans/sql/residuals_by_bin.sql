WITH o AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS rk, count(*) OVER () AS n FROM (SELECT apr AS v FROM offers WHERE apr IS NOT NULL)),
q AS (SELECT unnest(range(0, 25 + 1)) AS i),
pos AS (SELECT i, (i * (n - 1)) // 25 AS lo, (i * (n - 1)) % 25 AS rem FROM q, (SELECT max(n) AS n FROM o)),
e AS (
  SELECT DISTINCT CASE WHEN rem = 0 THEN a.v ELSE a.v + (rem / 25e0) * (b.v - a.v) END AS edge
  FROM pos JOIN o a ON a.rk = pos.lo LEFT JOIN o b ON b.rk = pos.lo + 1
),
el AS (SELECT list(edge ORDER BY edge) AS edges FROM e),
binned AS (
  SELECT o2.*, CAST(len(list_filter(edges[2:len(edges) - 1], lambda t: t < apr)) AS INT) AS bin
  FROM offers o2, el WHERE apr IS NOT NULL
)
SELECT bin, count(*) AS count, avg(apr) AS apr_mean, avg(take_up - p_hat) AS resid_mean,
       median(take_up - p_hat) AS resid_median, stddev_samp(take_up - p_hat) AS resid_std,
       min(apr) AS apr_min, max(apr) AS apr_max
FROM binned GROUP BY bin
