WITH RECURSIVE used AS $usable_observations,
scales AS (
    SELECT avg(x0) AS c0, avg(x1) AS c1, avg(x2) AS c2,
           if(min(x0) < max(x0), 1 / stddev_samp(x0), 0) AS f0,
           if(min(x1) < max(x1), 1 / stddev_samp(x1), 0) AS f1,
           if(min(x2) < max(x2), 1 / stddev_samp(x2), 0) AS f2
    FROM used
),
scaled AS (
    SELECT (x0 - c0) * f0 AS z0, (x1 - c1) * f1 AS z1, (x2 - c2) * f2 AS z2, label FROM used, scales
),
path (n_steps, u0, u1, u2, b, converged) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, false
    UNION ALL
    SELECT n_steps + 1, u0 - d0, u1 - d1, u2 - d2, b - db,
           sqrt(d0 ** 2 + d1 ** 2 + d2 ** 2 + db ** 2) < 1e-6 * greatest(
               1, sqrt((u0 - d0) ** 2 + (u1 - d1) ** 2 + (u2 - d2) ** 2 + (b - db) ** 2))
    FROM (
        SELECT n_steps, u0, u1, u2, b, 0.5 * avg(r * z0) AS d0, 0.5 * avg(r * z1) AS d1,
               0.5 * avg(r * z2) AS d2, 0.5 * avg(r) AS db
        FROM (SELECT *, u0 * z0 + u1 * z1 + u2 * z2 + b - label AS r FROM path, scaled)
        WHERE n_steps < 100 AND NOT converged
        GROUP BY ALL
    )
)
SELECT n_steps, converged, u0 * f0 AS w0, u1 * f1 AS w1, u2 * f2 AS w2,
       b - w0 * c0 - w1 * c1 - w2 * c2 AS intercept
FROM path, scales
ORDER BY n_steps DESC
LIMIT 1
