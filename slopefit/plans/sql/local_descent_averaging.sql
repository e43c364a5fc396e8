WITH RECURSIVE used AS $usable_observations,
-- Every fifth step ends by replacing each source's model with the weighted average.
path (step, source, w0, w1, w2, intercept) AS (
    SELECT DISTINCT 0, source_id, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM used
    UNION ALL
    SELECT step + 1, source,
           if(step % 5 = 4, sum(n * v0) OVER () / sum(n) OVER (), v0),
           if(step % 5 = 4, sum(n * v1) OVER () / sum(n) OVER (), v1),
           if(step % 5 = 4, sum(n * v2) OVER () / sum(n) OVER (), v2),
           if(step % 5 = 4, sum(n * vb) OVER () / sum(n) OVER (), vb)
    FROM (
        SELECT step, source, count(*) AS n, w0 - 0.2 * avg(r * x0) AS v0,
               w1 - 0.2 * avg(r * x1) AS v1, w2 - 0.2 * avg(r * x2) AS v2,
               intercept - 0.2 * avg(r) AS vb
        FROM (
            SELECT *, w0 * x0 + w1 * x1 + w2 * x2 + intercept - label AS r
            FROM path JOIN used ON source IS NOT DISTINCT FROM source_id
        )
        WHERE step < 40
        GROUP BY step, source, w0, w1, w2, intercept
    )
)
SELECT step // 5 AS round_no, any_value(w0) AS w0, any_value(w1) AS w1, any_value(w2) AS w2,
       any_value(intercept) AS intercept,
       avg((w0 * x0 + w1 * x1 + w2 * x2 + intercept - label) ** 2) / 2 AS loss,
       count(DISTINCT [source]) AS n_groups
FROM path JOIN used ON source IS NOT DISTINCT FROM source_id
WHERE step > 0 AND step % 5 = 0
GROUP BY step
