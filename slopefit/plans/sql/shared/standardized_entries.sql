-- One row per sample and term; the intercept is a feature -1 that is always 1.
SELECT sample_id, label, feature_index, centre, factor, (x - centre) * factor AS z
FROM (
    SELECT *, avg(x) OVER feature AS centre,
           CASE WHEN min(x) OVER feature < max(x) OVER feature
                THEN 1 / stddev_samp(x) OVER feature ELSE 0 END AS factor
    FROM $wide_entries
    WINDOW feature AS (PARTITION BY feature_index)
    UNION ALL
    SELECT sample_id, label, -1, 1, 0, 1 FROM $wide_entries WHERE feature_index = 0
)
