WITH RECURSIVE used AS $usable_observations,
path (step, step_size, w0, w1, w2, intercept) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, best, w0 - best * g0, w1 - best * g1, w2 - best * g2, intercept - best * gb
    FROM (
        SELECT step, w0, w1, w2, intercept, g0, g1, g2, gb,
               coalesce(avg(g0 ** 2 + g1 ** 2 + g2 ** 2 + gb ** 2)
                        / nullif(avg((g0 * x0 + g1 * x1 + g2 * x2 + gb) ** 2), 0), 0) AS best
        FROM used, (
            SELECT step, w0, w1, w2, intercept,
                   avg(r * x0) AS g0, avg(r * x1) AS g1, avg(r * x2) AS g2, avg(r) AS gb
            FROM (SELECT *, w0 * x0 + w1 * x1 + w2 * x2 + intercept - label AS r FROM path, used)
            WHERE step < 10
            GROUP BY ALL
        )
        GROUP BY ALL
    )
)
SELECT step, step_size, w0, w1, w2, intercept,
       avg((w0 * x0 + w1 * x1 + w2 * x2 + intercept - label) ** 2) / 2 AS loss
FROM path, used
WHERE step > 0
GROUP BY ALL
