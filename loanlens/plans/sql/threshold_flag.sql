SELECT offer_id, p_hat, CASE WHEN p_hat IS NULL OR isnan(p_hat) THEN NULL WHEN p_hat >= 0.5e0 THEN 1 ELSE 0 END AS flag
FROM offers
