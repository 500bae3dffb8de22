WITH x AS (SELECT * FROM {{_ranged_offers}} y),
m AS (
  SELECT range_name, least(greatest(avg(take_up), 1e-6), 1 - 1e-6) AS my, least(greatest(avg(pc), 1e-6), 1 - 1e-6) AS mp
  FROM x WHERE range_name IS NOT NULL AND take_up IS NOT NULL GROUP BY 1
), f AS (SELECT range_name, ln(my / (1 - my)) - ln(mp / (1 - mp)) AS delta FROM m)
SELECT offer_id, x.range_name, f.delta,
       CASE WHEN f.delta IS NULL THEN pc
            ELSE least(greatest(1 / (1 + exp(-(ln(pc / (1 - pc)) + f.delta))), 1e-6), 1 - 1e-6) END AS p_adj
FROM x LEFT JOIN f ON x.range_name = f.range_name
