SELECT decile, count(*) AS n, min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       avg(prediction) AS mean_prediction, avg(label) AS mean_label,
       sqrt(avg(served_residual ** 2)) AS rmse
FROM (
    SELECT *, 1.5 * x0 + 0.3 * x1 - 0.7 * x2 + 2 AS prediction,
           (10 * (rank() OVER (ORDER BY prediction) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM $usable_observations
)
GROUP BY decile
