WITH c AS (SELECT offer_id, CASE WHEN p_hat IS NOT NULL AND NOT isnan(p_hat) THEN least(greatest(p_hat, 1e-6), 1 - 1e-6) END AS p FROM offers)
SELECT offer_id, p AS p_clipped, ln(p / (1 - p)) AS logit, 1 / (1 + exp(-ln(p / (1 - p)))) AS p_back FROM c
