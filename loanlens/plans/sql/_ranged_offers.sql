SELECT o.*, r.range_name,
       CASE WHEN p_hat IS NOT NULL AND NOT isnan(p_hat) THEN least(greatest(p_hat, 1e-6), 1 - 1e-6) END AS pc
FROM offers o LEFT JOIN apr_ranges r
  ON (r.min_apr IS NULL AND r.max_apr IS NULL)
  OR (o.apr IS NOT NULL AND (r.min_apr IS NULL OR o.apr >= r.min_apr) AND (r.max_apr IS NULL OR o.apr < r.max_apr))
