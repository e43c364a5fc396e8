WITH entries AS (
    SELECT sample_id, intercept,
           (generate_subscripts(features, 1) - 1)::INT AS feature_index,
           unnest(features)::DOUBLE AS x, unnest(coefficients) AS w
    FROM $wide_verdicts JOIN $models_in_service ON width = 32
    WHERE verdict = 'ok'
),
shares AS (
    SELECT sample_id, feature_index,
           CASE WHEN min(x) OVER feature < max(x) OVER feature
                THEN w * (x - avg(x) OVER feature) ELSE 0 END AS contribution,
           sum(w * x) OVER (PARTITION BY sample_id) + intercept AS prediction
    FROM entries
    WINDOW feature AS (PARTITION BY feature_index)
)
SELECT sample_id,
       (row_number() OVER (
           PARTITION BY sample_id ORDER BY abs(contribution) DESC, feature_index
       ))::INT AS place,
       feature_index, contribution, prediction, avg(prediction) OVER () AS baseline
FROM shares
QUALIFY place <= 3
