WITH o AS (
  SELECT *, least(greatest(p_hat, 1e-6), 1 - 1e-6) AS p, offered_at < TIMESTAMP '2024-01-01' AS early FROM {{_ranged_offers}} r
), f AS (
  SELECT range_name, least(greatest(avg(take_up), 1e-6), 1 - 1e-6) AS y, avg(p) AS m
  FROM o WHERE early AND take_up IS NOT NULL AND range_name IS NOT NULL GROUP BY range_name
), a AS (
  SELECT o.range_name, take_up, p,
         CASE WHEN m IS NULL THEN p
              ELSE least(greatest(1 / (1 + exp(-(ln(p / (1 - p)) + ln(y / (1 - y)) - ln(m / (1 - m))))), 1e-6), 1 - 1e-6) END AS q
  FROM o LEFT JOIN f USING (range_name) WHERE NOT early
)
SELECT range_name, count(*) AS n, count(take_up) AS n_labelled, avg(take_up) AS take_up_rate,
       avg(p) FILTER (take_up IS NOT NULL) AS mean_before, avg(q) FILTER (take_up IS NOT NULL) AS mean_after,
       avg((p - take_up) ** 2) AS brier_before, avg((q - take_up) ** 2) AS brier_after,
       count(*) FILTER (q >= 0.5) AS n_flagged, avg(take_up) FILTER (q >= 0.5) AS flagged_take_up_rate
FROM a GROUP BY range_name
