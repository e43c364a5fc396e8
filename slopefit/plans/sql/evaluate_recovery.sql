WITH RECURSIVE used AS (
    SELECT x0, x1, x2, 1.5 * x0 + 0.3 * x1 - 0.7 * x2 AS label
    FROM observations
    WHERE isfinite(x0) AND isfinite(x1) AND isfinite(x2)
),
path (n_steps, w0, w1, w2, b) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT n_steps + 1, w0 - 0.5 * avg(r * x0), w1 - 0.5 * avg(r * x1), w2 - 0.5 * avg(r * x2),
           b - 0.5 * avg(r)
    FROM (SELECT *, w0 * x0 + w1 * x1 + w2 * x2 + b - label AS r FROM path, used)
    WHERE n_steps < 20
    GROUP BY n_steps, w0, w1, w2, b
)
SELECT n_steps, count(*) AS n, avg(r * r) AS mse, sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae,
       CASE WHEN min(label) < max(label) THEN 1 - avg(r * r) / var_pop(label) END AS r2,
       max(greatest(abs(w0 - 1.5), abs(w1 - 0.3), abs(w2 + 0.7), abs(b))) AS max_weight_error
FROM (SELECT *, w0 * x0 + w1 * x1 + w2 * x2 + b - label AS r FROM path, used)
WHERE n_steps IN (5, 10, 20)
GROUP BY n_steps
