WITH RECURSIVE entries AS $sparse_entries,
counts AS (SELECT feature_index, sum(copies)::BIGINT AS n_rows FROM entries GROUP BY ALL),
path (step, feature_index, coefficient) AS (
    SELECT 0, feature_index, 0::DOUBLE FROM counts
    UNION ALL
    SELECT step + 1, feature_index,
           coefficient - 0.5 * sum(copies * r * x) / (SELECT max(n_rows) FROM counts)
    FROM (
        SELECT *, sum(coefficient * x) OVER (PARTITION BY sample_id) - label AS r
        FROM path JOIN entries USING (feature_index)
        WHERE step < 20
    )
    GROUP BY step, feature_index, coefficient
)
SELECT feature_index, coefficient, n_rows
FROM path JOIN counts USING (feature_index)
WHERE step = 20
