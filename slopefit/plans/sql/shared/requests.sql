SELECT *, coalesce(isfinite(x0) AND isfinite(x1) AND isfinite(x2), false) AS scorable
FROM score_requests
