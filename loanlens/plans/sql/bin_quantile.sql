WITH o AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS rk, count(*) OVER () AS n FROM (SELECT apr AS v FROM offers WHERE apr IS NOT NULL)),
q AS (SELECT unnest(range(0, 10 + 1)) AS i),
pos AS (SELECT i, (i * (n - 1)) // 10 AS lo, (i * (n - 1)) % 10 AS rem FROM q, (SELECT max(n) AS n FROM o)),
e AS (
  SELECT DISTINCT CASE WHEN rem = 0 THEN a.v ELSE a.v + (rem / 10e0) * (b.v - a.v) END AS edge
  FROM pos JOIN o a ON a.rk = pos.lo LEFT JOIN o b ON b.rk = pos.lo + 1
),
el AS (SELECT list(edge ORDER BY edge) AS edges FROM e),
bins AS (SELECT unnest(range(0, greatest(len(edges) - 1, 1))) AS bin, edges FROM el),
b AS (SELECT CAST(bin AS INT) AS bin, edges[bin + 1] AS lower, edges[least(bin + 2, len(edges))] AS upper FROM bins),
x AS (
  SELECT CAST(len(list_filter(edges[2:len(edges) - 1], lambda t: t < apr)) AS INT) AS bin
  FROM offers, el WHERE apr IS NOT NULL
)
SELECT b.bin, lower, upper, (SELECT count(*) FROM x WHERE x.bin = b.bin) AS n FROM b
