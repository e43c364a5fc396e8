WITH RECURSIVE used AS (
    SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS day,
           dense_rank() OVER (ORDER BY day) AS turn
    FROM $usable_observations
),
path (step, received_day, n, mse_before, w0, w1, w2, intercept) AS (
    SELECT 0, NULL::DATE, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, day, count(*), avg(r * r), w0 - 0.5 * avg(r * x0), w1 - 0.5 * avg(r * x1),
           w2 - 0.5 * avg(r * x2), intercept - 0.5 * avg(r)
    FROM (
        SELECT *, w0 * x0 + w1 * x1 + w2 * x2 + intercept - label AS r
        FROM path JOIN used ON turn = step + 1
    )
    GROUP BY step, day, w0, w1, w2, intercept
)
SELECT * EXCLUDE (step) FROM path WHERE step > 0
