SELECT obs_id,
       CASE WHEN isfinite(x0) AND isfinite(x1) AND isfinite(x2) THEN [x0, x1, x2] END AS features
FROM observations
