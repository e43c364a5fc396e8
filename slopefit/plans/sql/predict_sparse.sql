WITH samples AS $sparse_verdicts,
model AS (SELECT * FROM $models_in_service WHERE width = 50000),
weights AS (
    SELECT generate_subscripts(coefficients, 1) - 1 AS feature_index, unnest(coefficients) AS w
    FROM model
),
entries AS (
    SELECT DISTINCT sample_id, unnest(indices) AS feature_index, unnest(vals) AS x
    FROM samples
    WHERE verdict = 'ok'
),
products AS (
    SELECT sample_id, sum(x * w) AS total
    FROM entries JOIN weights USING (feature_index)
    GROUP BY sample_id
)
SELECT sample_id, (SELECT model_id FROM model) AS model_id,
       CASE WHEN verdict = 'ok' THEN coalesce(total, 0) + (SELECT intercept FROM model)
       END AS prediction
FROM samples LEFT JOIN products USING (sample_id)
