SELECT sample_id, model_id, verdict AS status,
       CASE WHEN verdict = 'ok' THEN intercept
            + list_sum(list_transform(features, lambda x, place: x::DOUBLE * coefficients[place]))
       END AS prediction
FROM $wide_verdicts JOIN $models_in_service ON width = 32
