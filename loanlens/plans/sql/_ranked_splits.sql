WITH st AS (
  SELECT dataset_split, champion_score AS s, count(*) FILTER (WHERE bad_flag = 1) AS pos,
         count(*) FILTER (WHERE bad_flag <> 1) AS neg
  FROM loan_book WHERE bad_flag IS NOT NULL AND champion_score IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
       sum(pos) OVER (PARTITION BY dataset_split) AS P, sum(neg) OVER (PARTITION BY dataset_split) AS N
FROM st
WINDOW w AS (PARTITION BY dataset_split ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
