SELECT segment, month, n, pred_rate, actual_rate, error FROM {{_segment_monthly}} s
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY month DESC) <= 12
