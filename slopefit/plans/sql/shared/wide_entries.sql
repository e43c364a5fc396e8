SELECT sample_id, label,
       (generate_subscripts(features, 1) - 1)::INT AS feature_index,
       unnest(features)::DOUBLE AS x
FROM $wide_verdicts
WHERE verdict = 'ok' AND isfinite(label)
