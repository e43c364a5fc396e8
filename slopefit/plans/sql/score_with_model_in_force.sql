WITH models AS (SELECT * FROM $usable_models WHERE width = 3),
wanted AS (
    SELECT DISTINCT *,
           coalesce(pinned_model_id, (
               SELECT model_id FROM models WHERE released_at <= requested_at
               ORDER BY released_at DESC, model_id DESC LIMIT 1
           )) AS wanted_id
    FROM $requests
)
SELECT request_id, model_id,
       CASE WHEN model_id IS NULL THEN 'no_model' WHEN scorable THEN 'ok'
            ELSE 'bad_feature' END AS status,
       CASE WHEN scorable THEN w0 * x0 + w1 * x1 + w2 * x2 + intercept END AS prediction
FROM wanted LEFT JOIN models ON model_id = wanted_id
