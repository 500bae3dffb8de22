WITH s AS (SELECT * FROM {{_segment_monthly}} x),
k AS (SELECT DISTINCT segment FROM s ORDER BY segment ASC NULLS LAST LIMIT 3)
SELECT segment, month, n, pred_rate, actual_rate, error FROM s
WHERE segment IN (SELECT segment FROM k WHERE segment IS NOT NULL)
   OR (segment IS NULL AND EXISTS (SELECT 1 FROM k WHERE segment IS NULL))
