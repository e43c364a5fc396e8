SELECT DISTINCT outcome_id, request_id, 1.5 * x0 + 0.3 * x1 - 0.7 * x2 + 2 AS prediction, label,
       label - prediction AS residual
FROM outcomes JOIN $requests USING (request_id)
WHERE scorable AND isfinite(label)
  AND epoch_us(reported_at) - epoch_us(requested_at) BETWEEN 0 AND epoch_us(INTERVAL 72 HOURS)
