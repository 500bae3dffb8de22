WITH RECURSIVE latest AS (
  SELECT * FROM card_statements
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) = 1
), s AS (
  SELECT statement_id, card_id, statement_date, dpd_bucket, missed_payment,
         CASE WHEN paid_amount / nullif(min_due, 0) IS NOT NULL THEN least(greatest(paid_amount / nullif(min_due, 0), 0e0), 1.2e0) END AS pr,
         row_number() OVER (PARTITION BY card_id ORDER BY statement_date, statement_id) AS rn
  FROM latest
), r AS (
  SELECT s.*, CASE WHEN missed_payment = 1 THEN 30 ELSE 0 END AS lvl FROM s WHERE rn = 1
  UNION ALL
  SELECT s.*, CASE WHEN s.missed_payment = 1 THEN least(r.lvl + 30, 90)
                   WHEN s.pr > 0.6e0 THEN greatest(r.lvl - 30, 0) ELSE r.lvl END
  FROM r JOIN s ON s.card_id = r.card_id AND s.rn = r.rn + 1
)
SELECT statement_id, card_id, statement_date, dpd_bucket, CAST(lvl AS INT) AS dpd_ladder,
       CASE WHEN lvl = dpd_bucket THEN 1 ELSE 0 END AS matches
FROM r
