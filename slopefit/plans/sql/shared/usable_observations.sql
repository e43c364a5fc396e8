SELECT *, label - (1.5 * x0 + 0.3 * x1 - 0.7 * x2 + 2) AS served_residual
FROM observations
WHERE isfinite(x0) AND isfinite(x1) AND isfinite(x2) AND isfinite(label)
