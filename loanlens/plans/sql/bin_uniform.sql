WITH mm AS (SELECT min(apr) AS lo, max(apr) AS hi FROM offers WHERE apr IS NOT NULL),
e AS (
  SELECT i, CASE WHEN i = 0 THEN lo + i * (hi - lo) / 10e0 - 0.001e0 * (hi - lo) WHEN i = 10 THEN hi ELSE lo + i * (hi - lo) / 10e0 END AS edge
  FROM mm, (SELECT unnest(range(0, 11)) AS i)
), el AS (SELECT list(edge ORDER BY i) AS edges FROM e),
x AS (SELECT CAST(len(list_filter(edges[2:10], lambda t: t < apr)) AS INT) AS bin FROM offers, el WHERE apr IS NOT NULL)
SELECT CAST(i AS INT) AS bin, edges[i + 1] AS lower, edges[i + 2] AS upper,
       (SELECT count(*) FROM x WHERE x.bin = i) AS n
FROM el, (SELECT unnest(range(0, 10)) AS i)
