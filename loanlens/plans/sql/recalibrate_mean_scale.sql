WITH x AS (SELECT * FROM {{_ranged_offers}} y),
f AS (
  SELECT range_name, CASE WHEN avg(pc) > 0 THEN avg(take_up) / avg(pc) ELSE 1e0 END AS k
  FROM x WHERE range_name IS NOT NULL AND take_up IS NOT NULL GROUP BY 1
)
SELECT offer_id, x.range_name, f.k,
       CASE WHEN f.k IS NULL THEN pc ELSE least(greatest(f.k * pc, 1e-6), 1 - 1e-6) END AS p_adj
FROM x LEFT JOIN f ON x.range_name = f.range_name
