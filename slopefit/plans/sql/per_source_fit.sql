WITH RECURSIVE used AS $usable_observations,
scales AS (
    SELECT source_id, count(*) AS n, avg(x0) AS c0, avg(x1) AS c1, avg(x2) AS c2,
           if(min(x0) < max(x0), 1 / stddev_samp(x0), 0) AS f0,
           if(min(x1) < max(x1), 1 / stddev_samp(x1), 0) AS f1,
           if(min(x2) < max(x2), 1 / stddev_samp(x2), 0) AS f2
    FROM used
    GROUP BY source_id
    HAVING count(*) >= 10
),
scaled AS (
    SELECT scales.*, (x0 - c0) * f0 AS z0, (x1 - c1) * f1 AS z1, (x2 - c2) * f2 AS z2, label
    FROM used JOIN scales USING (source_id)
),
path (source_id, step, u0, u1, u2, b) AS (
    SELECT source_id, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM scales
    UNION ALL
    SELECT source_id, step + 1, u0 - 0.5 * avg(r * z0), u1 - 0.5 * avg(r * z1),
           u2 - 0.5 * avg(r * z2), b - 0.5 * avg(r)
    FROM (
        SELECT *, u0 * z0 + u1 * z1 + u2 * z2 + b - label AS r
        FROM path JOIN scaled USING (source_id)
    )
    WHERE step < 20
    GROUP BY source_id, step, u0, u1, u2, b
)
SELECT source_id, n, u0 * f0 AS w0, u1 * f1 AS w1, u2 * f2 AS w2,
       b - u0 * f0 * c0 - u1 * f1 * c1 - u2 * f2 * c2 AS intercept,
       sqrt(avg((u0 * z0 + u1 * z1 + u2 * z2 + b - label) ** 2)) AS rmse
FROM path JOIN scaled USING (source_id)
WHERE step = 20
GROUP BY ALL
