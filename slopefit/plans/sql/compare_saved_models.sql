WITH models AS (SELECT model_id, w0, w1, w2, intercept FROM $usable_models WHERE width = 3),
measured AS (
    SELECT w0, w1, w2, intercept, count(*) AS n, avg(r * r) AS mse, avg(abs(r)) AS mae,
           CASE WHEN min(label) < max(label) THEN 1 - avg(r * r) / var_pop(label) END AS r2
    FROM (
        SELECT *, label - (w0 * x0 + w1 * x1 + w2 * x2 + intercept) AS r
        FROM (SELECT DISTINCT w0, w1, w2, intercept FROM models), $usable_observations
    )
    GROUP BY ALL
)
SELECT model_id, n, mse, sqrt(mse) AS rmse, mae, r2, (rank() OVER (ORDER BY mse))::INT AS model_rank
FROM models JOIN measured USING (w0, w1, w2, intercept)
