WITH checked (table_name, id, label, features_verdict) AS (
    SELECT 'observations', obs_id, label,
           CASE WHEN isfinite(x0) AND isfinite(x1) AND isfinite(x2) THEN 'ok' ELSE 'bad_feature' END
    FROM observations
    UNION ALL
    SELECT 'wide_samples', sample_id, label, verdict FROM $wide_verdicts
    UNION ALL
    SELECT 'sparse_samples', sample_id, label, verdict FROM $sparse_verdicts
)
SELECT table_name,
       CASE WHEN features_verdict <> 'ok' OR isfinite(label) THEN features_verdict
            ELSE 'bad_label' END AS verdict,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM checked
GROUP BY ALL
