WITH RECURSIVE used AS $usable_observations,
path (step, w0, w1, w2, intercept) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, w0 - 0.5 * avg(r * x0), w1 - 0.5 * avg(r * x1), w2 - 0.5 * avg(r * x2),
           intercept - 0.5 * avg(r)
    FROM (SELECT *, w0 * x0 + w1 * x1 + w2 * x2 + intercept - label AS r FROM path, used)
    WHERE step < 20
    GROUP BY step, w0, w1, w2, intercept
)
SELECT step, w0, w1, w2, intercept,
       avg((w0 * x0 + w1 * x1 + w2 * x2 + intercept - label) ** 2) / 2 AS loss, count(*) AS n
FROM path, used
GROUP BY ALL
