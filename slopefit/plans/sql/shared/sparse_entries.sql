-- One row per distinct sample and stored term; the intercept is a feature -1 that is always 1.
SELECT sample_id, label, copies,
       unnest(list_prepend(-1, indices)) AS feature_index,
       unnest(list_prepend(1.0::DOUBLE, vals)) AS x
FROM (
    SELECT sample_id, label, indices, vals, count(*) AS copies
    FROM $sparse_verdicts
    WHERE verdict = 'ok' AND isfinite(label)
    GROUP BY ALL
)
