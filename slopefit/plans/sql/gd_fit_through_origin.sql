WITH RECURSIVE used AS $usable_observations,
scales AS (
    SELECT coalesce(1 / nullif(sqrt(avg(x0 * x0)), 0), 0) AS f0,
           coalesce(1 / nullif(sqrt(avg(x1 * x1)), 0), 0) AS f1,
           coalesce(1 / nullif(sqrt(avg(x2 * x2)), 0), 0) AS f2
    FROM used
),
scaled AS (SELECT scales.*, x0 * f0 AS z0, x1 * f1 AS z1, x2 * f2 AS z2, label FROM used, scales),
path (step, u0, u1, u2) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, u0 - 0.5 * avg(r * z0), u1 - 0.5 * avg(r * z1), u2 - 0.5 * avg(r * z2)
    FROM (SELECT *, u0 * z0 + u1 * z1 + u2 * z2 - label AS r FROM path, scaled)
    WHERE step < 30
    GROUP BY step, u0, u1, u2
)
SELECT u0 * f0 AS w0, u1 * f1 AS w1, u2 * f2 AS w2, avg(r * r) / 2 AS loss,
       1 - sum(r * r) / nullif(sum(label * label), 0) AS r2, count(*) AS n
FROM (SELECT *, u0 * z0 + u1 * z1 + u2 * z2 - label AS r FROM path, scaled WHERE step = 30)
GROUP BY ALL
