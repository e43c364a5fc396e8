WITH RECURSIVE used AS (SELECT *, (obs_id % 10 + 10) % 10 AS row_batch FROM $usable_observations),
path (step, batch, n_batch, batch_loss, w0, w1, w2, intercept) AS (
    SELECT 0, 0, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, step % 10, count(r), avg(r * r) / 2,
           w0 - 0.5 * coalesce(avg(r * x0), 0), w1 - 0.5 * coalesce(avg(r * x1), 0),
           w2 - 0.5 * coalesce(avg(r * x2), 0), intercept - 0.5 * coalesce(avg(r), 0)
    FROM (
        SELECT *, w0 * x0 + w1 * x1 + w2 * x2 + intercept - label AS r
        FROM path LEFT JOIN used ON row_batch = step % 10
    )
    WHERE step < 30
    GROUP BY step, w0, w1, w2, intercept
)
SELECT * FROM path WHERE step > 0
