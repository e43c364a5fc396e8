WITH RECURSIVE entries AS $standardized_entries,
path (step, feature_index, u) AS (
    SELECT DISTINCT 0, feature_index, 0::DOUBLE FROM entries
    UNION ALL
    SELECT step + 1, feature_index, u - 0.2 * avg(r * z)
    FROM (
        SELECT *, sum(u * z) OVER (PARTITION BY sample_id) - label AS r
        FROM path JOIN entries USING (feature_index)
        WHERE step < 30
    )
    GROUP BY step, feature_index, u
),
fitted AS (
    SELECT feature_index, any_value(u * factor) AS w, any_value(centre) AS centre,
           avg(r * r) / 2 AS loss, count(*) AS n
    FROM (
        SELECT *, sum(u * z) OVER (PARTITION BY sample_id) - label AS r
        FROM path JOIN entries USING (feature_index)
        WHERE step = 30
    )
    GROUP BY feature_index
)
SELECT feature_index, w - if(feature_index = -1, sum(w * centre) OVER (), 0) AS coefficient, loss, n
FROM fitted
