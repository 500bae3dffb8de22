WITH l AS (
  SELECT cohort AS side, 'region_code' AS feature, region_code AS value FROM applications WHERE region_code IS NOT NULL AND cohort IN ('baseline', 'current')
  UNION ALL SELECT cohort, 'employment', employment FROM applications WHERE employment IS NOT NULL AND cohort IN ('baseline', 'current')
  UNION ALL SELECT cohort, 'housing', housing FROM applications WHERE housing IS NOT NULL AND cohort IN ('baseline', 'current')
), t AS (
  SELECT feature, count(*) FILTER (WHERE side = 'baseline') AS bt, count(*) FILTER (WHERE side = 'current') AS ct FROM l GROUP BY 1
), c AS (
  SELECT feature, value, count(*) FILTER (WHERE side = 'baseline') AS base_count,
         count(*) FILTER (WHERE side = 'current') AS cur_count FROM l GROUP BY 1, 2
), s AS (
  SELECT c.feature, value AS category, base_count, cur_count, base_count / bt AS base_share, cur_count / ct AS cur_share
  FROM c JOIN t USING (feature)
)
SELECT *, (CASE WHEN base_share > 0 THEN base_share ELSE 1e-6 END - CASE WHEN cur_share > 0 THEN cur_share ELSE 1e-6 END)
          * ln(CASE WHEN base_share > 0 THEN base_share ELSE 1e-6 END / CASE WHEN cur_share > 0 THEN cur_share ELSE 1e-6 END) AS contribution
FROM s
