WITH RECURSIVE used AS $usable_observations,
trials AS (
    SELECT trial_id, coalesce(step_size, 0.5) AS rate, coalesce(max_iter, 100) AS steps,
           coalesce(num_batches, 1) AS batches, coalesce(fit_intercept, true) AS has_intercept
    FROM param_maps
),
path (trial_id, step, w0, w1, w2, intercept) AS (
    SELECT trial_id, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM trials
    WHERE isfinite(rate) AND rate > 0 AND steps >= 0 AND batches >= 1
    UNION ALL
    SELECT trial_id, step + 1, w0 - rate * coalesce(avg(r * x0), 0),
           w1 - rate * coalesce(avg(r * x1), 0), w2 - rate * coalesce(avg(r * x2), 0),
           if(has_intercept, intercept - rate * coalesce(avg(r), 0), 0)
    FROM (
        SELECT *, if((obs_id % batches - step) % batches = 0,
                     w0 * x0 + w1 * x1 + w2 * x2 + intercept - label, NULL) AS r
        FROM path JOIN trials USING (trial_id), used
        WHERE step < steps
    )
    GROUP BY trial_id, rate, has_intercept, step, w0, w1, w2, intercept
),
finished AS (
    SELECT trial_id, w0, w1, w2, intercept, avg(r * r) / 2 AS loss,
           sum(r * r - label * label) <= 0 AS improved
    FROM (
        SELECT *, w0 * x0 + w1 * x1 + w2 * x2 + intercept - label AS r
        FROM path JOIN trials USING (trial_id), used
        WHERE step = steps
    )
    GROUP BY ALL
)
SELECT trial_id,
       CASE improved WHEN true THEN 'ok' WHEN false THEN 'diverged' ELSE 'invalid' END AS status,
       if(improved, w0, NULL) AS w0, if(improved, w1, NULL) AS w1, if(improved, w2, NULL) AS w2,
       if(improved, intercept, NULL) AS intercept, if(improved, loss, NULL) AS loss
FROM trials LEFT JOIN finished USING (trial_id)
