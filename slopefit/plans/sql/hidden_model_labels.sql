SELECT obs_id,
       CASE WHEN isfinite(x0) AND isfinite(x1) AND isfinite(x2)
            THEN 1.5 * x0 + 0.3 * x1 - 0.7 * x2 END AS hidden_label
FROM observations
