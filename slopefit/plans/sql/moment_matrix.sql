WITH features AS $wide_entries,
entries AS (
    SELECT sample_id, feature_index, x FROM features
    UNION ALL
    SELECT sample_id, 32, label FROM features WHERE feature_index = 0
),
pairs AS (
    SELECT a.feature_index AS index_a, b.feature_index AS index_b, count(*) AS n,
           min(a.x) < max(a.x) AND min(b.x) < max(b.x) AS both_vary,
           covar_samp(a.x, b.x) AS covariance, corr(a.x, b.x) AS correlation
    FROM entries AS a JOIN entries AS b USING (sample_id)
    WHERE a.feature_index <= b.feature_index
    GROUP BY ALL
)
SELECT index_a, index_b, n, if(both_vary, covariance, 0) AS covariance,
       if(both_vary, correlation, NULL) AS correlation
FROM pairs
WHERE n > 1
