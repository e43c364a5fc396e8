WITH entries AS $wide_entries,
residuals AS (
    SELECT sample_id, sum(x * [1.5, 0.3, -0.7][feature_index % 3 + 1]) - label AS r
    FROM entries
    GROUP BY sample_id, label
)
SELECT feature_index, avg(r * x) AS gradient, avg(r * r) / 2 AS loss, count(*) AS n
FROM entries JOIN residuals USING (sample_id)
GROUP BY feature_index
UNION ALL
SELECT -1, avg(r), avg(r * r) / 2, count(*) FROM residuals HAVING count(*) > 0
