WITH RECURSIVE model AS (SELECT * FROM $models_in_service WHERE width = 3),
used AS (SELECT * FROM $usable_observations WHERE received_at >= (SELECT released_at FROM model)),
path (step, w0, w1, w2, intercept, previous_loss) AS (
    SELECT 0, w0, w1, w2, intercept, NULL::DOUBLE FROM model
    UNION ALL
    SELECT step + 1, w0 - 0.5 * coalesce(avg(r * x0), 0), w1 - 0.5 * coalesce(avg(r * x1), 0),
           w2 - 0.5 * coalesce(avg(r * x2), 0), intercept - 0.5 * coalesce(avg(r), 0),
           avg(r * r) / 2
    FROM (
        SELECT *, w0 * x0 + w1 * x1 + w2 * x2 + intercept - label AS r
        FROM path LEFT JOIN used ON true
    )
    WHERE step < 11
    GROUP BY step, w0, w1, w2, intercept
)
SELECT (SELECT model_id FROM model) AS model_id, (SELECT count(*) FROM used) AS n,
       w0, w1, w2, intercept,
       (SELECT previous_loss FROM path WHERE step = 1) AS loss_before,
       (SELECT previous_loss FROM path WHERE step = 11) AS loss_after
FROM path
WHERE step = 10
