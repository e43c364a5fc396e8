SELECT count(*) AS n, avg(r * r) / 2 AS loss,
       avg(r * x0) AS grad_w0, avg(r * x1) AS grad_w1, avg(r * x2) AS grad_w2,
       avg(r) AS grad_intercept
FROM (SELECT *, 1.5 * x0 + 0.3 * x1 - 0.7 * x2 - label AS r FROM $usable_observations)
