WITH RECURSIVE raw AS (SELECT *, sample_id % 5 <> 0 AS trains FROM $wide_entries),
scales AS (
    SELECT feature_index, avg(x) AS centre, if(min(x) < max(x), 1 / stddev_samp(x), 0) AS factor
    FROM raw
    WHERE trains
    GROUP BY feature_index
),
entries AS (
    SELECT sample_id, label, trains, feature_index, (x - centre) * factor AS z
    FROM raw JOIN scales USING (feature_index)
    UNION ALL
    SELECT sample_id, label, trains, -1, 1 FROM raw WHERE feature_index = 0
),
-- Each row holds the errors after `step` and the coefficient after the step that follows.
path (step, feature_index, u, train_mse, validation_mse, improved) AS (
    SELECT DISTINCT -1, feature_index, 0::DOUBLE, 0::DOUBLE, 'infinity'::DOUBLE, true FROM entries
    UNION ALL
    SELECT step + 1, feature_index, u - 0.2 * avg(r * z) FILTER (trains),
           avg(r * r) FILTER (trains), avg(r * r) FILTER (NOT trains),
           avg(r * r) FILTER (NOT trains) < 0.99 * validation_mse
    FROM (
        SELECT *, sum(u * z) OVER (PARTITION BY sample_id) - label AS r
        FROM path JOIN entries USING (feature_index)
        WHERE improved AND step < 100
    )
    GROUP BY step, feature_index, u, validation_mse
)
SELECT step, train_mse, validation_mse,
       row_number() OVER (ORDER BY validation_mse, step) = 1 AS is_best
FROM path
WHERE feature_index = -1 AND step >= 0
