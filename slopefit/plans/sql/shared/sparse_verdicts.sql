SELECT sample_id, label, indices, vals,
       CASE WHEN width IS NULL OR indices IS NULL OR vals IS NULL THEN 'no_features'
            WHEN width <> 50000 THEN 'wrong_width'
            WHEN len(indices) <> len(vals)
              OR len(list_filter(indices, lambda i, place:
                     i BETWEEN 0 AND 49999 AND (place = 1 OR i > indices[place - 1])
                 )) < len(indices)
                THEN 'bad_indices'
            WHEN len(list_filter(vals, lambda v: isfinite(v))) < len(vals) THEN 'bad_feature'
            ELSE 'ok' END AS verdict
FROM (SELECT sample_id, label, features.* FROM sparse_samples)
