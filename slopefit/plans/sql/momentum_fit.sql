WITH RECURSIVE entries AS $standardized_entries,
methods (method, kept) AS (VALUES ('plain', 0.0), ('momentum', 0.7)),
path (method, step, feature_index, u, velocity, g, previous_loss) AS (
    SELECT DISTINCT method, 0, feature_index, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM methods, entries
    UNION ALL
    SELECT method, step + 1, feature_index, u - 0.1 * (kept * velocity + avg(r * z)),
           kept * velocity + avg(r * z), avg(r * z), avg(r * r) / 2
    FROM (
        SELECT *, sum(u * z) OVER (PARTITION BY method, sample_id) - label AS r
        FROM path JOIN methods USING (method) JOIN entries USING (feature_index)
        WHERE step < 31
    )
    GROUP BY method, kept, step, feature_index, u, velocity
)
SELECT method, step, lead(avg(previous_loss)) OVER (PARTITION BY method ORDER BY step) AS loss,
       sqrt(sum(g * g)) AS gradient_norm
FROM path
GROUP BY method, step
QUALIFY step BETWEEN 1 AND 30
