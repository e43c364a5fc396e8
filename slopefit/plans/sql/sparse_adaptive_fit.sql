WITH RECURSIVE entries AS (SELECT *, (sample_id % 5 + 5) % 5 AS batch FROM $sparse_entries),
batches AS (SELECT batch, sum(copies) AS n FROM entries WHERE feature_index = -1 GROUP BY batch),
path (step, feature_index, coefficient, squares) AS (
    SELECT DISTINCT 0, feature_index, 0::DOUBLE, 0::DOUBLE FROM entries
    UNION ALL
    SELECT step + 1, feature_index, coefficient - 0.5 * g / sqrt(squares + g * g + 1e-8),
           squares + g * g
    FROM (
        SELECT step, feature_index, coefficient, squares,
               sum(if(batch = step % 5, copies * r * x / n, 0)) AS g
        FROM (
            SELECT *, sum(coefficient * x) OVER (PARTITION BY sample_id) - label AS r
            FROM path JOIN entries USING (feature_index) JOIN batches USING (batch)
            WHERE step < 15
        )
        GROUP BY ALL
    )
)
SELECT feature_index, coefficient FROM path WHERE step = 15
