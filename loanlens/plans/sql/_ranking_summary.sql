SELECT dataset_split, CAST(max(P) + max(N) AS BIGINT) AS n, CAST(max(P) AS BIGINT) AS n_pos,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos + pos / 2e0)) / (max(P) * max(N)) END AS auc,
       CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS pr_auc,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN max(abs(tp / P - fp / N)) END AS ks
FROM {{_ranked_splits}} r GROUP BY dataset_split
