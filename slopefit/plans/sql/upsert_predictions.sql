SELECT obs_id, prediction, received_at AT TIME ZONE 'UTC' AS received_at,
       min(scored.received_at) OVER (PARTITION BY obs_id) AT TIME ZONE 'UTC' AS first_received_at
FROM (
    SELECT obs_id, received_at,
           CASE WHEN isfinite(x0) AND isfinite(x1) AND isfinite(x2)
                THEN 1.5 * x0 + 0.3 * x1 - 0.7 * x2 + 2 END AS prediction
    FROM observations
) AS scored
QUALIFY row_number() OVER (
    PARTITION BY obs_id ORDER BY scored.received_at DESC, prediction DESC NULLS LAST
) = 1
