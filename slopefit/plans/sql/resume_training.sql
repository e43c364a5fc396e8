-- An unbroken run of 24 steps.
WITH RECURSIVE entries AS $standardized_entries,
path (step, feature_index, u) AS (
    SELECT DISTINCT 0, feature_index, 0::DOUBLE FROM entries
    UNION ALL
    SELECT step + 1, feature_index,
           u - 0.05 * coalesce(avg(r * z) FILTER ((sample_id % 8 + 8) % 8 = step % 8), 0)
    FROM (
        SELECT *, sum(u * z) OVER (PARTITION BY sample_id) - label AS r
        FROM path JOIN entries USING (feature_index)
        WHERE step < 24
    )
    GROUP BY step, feature_index, u
),
fitted AS (
    SELECT feature_index, any_value(u * factor) AS w, any_value(centre) AS centre
    FROM path JOIN entries USING (feature_index)
    WHERE step = 24
    GROUP BY feature_index
)
SELECT feature_index, w - if(feature_index = -1, sum(w * centre) OVER (), 0) AS coefficient,
       11 AS resumed_after, 24 AS n_steps
FROM fitted
