SELECT *,
       CASE WHEN features IS NULL THEN 'no_features'
            WHEN len(features) <> 32 THEN 'wrong_width'
            WHEN len(list_filter(features, lambda v: isfinite(v))) < 32 THEN 'bad_feature'
            ELSE 'ok' END AS verdict
FROM wide_samples
