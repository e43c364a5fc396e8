SELECT source_id,
       (row_number() OVER (
           PARTITION BY source_id ORDER BY abs_residual DESC, obs_id
       ))::INT AS place,
       obs_id, abs_residual
FROM (
    SELECT source_id, obs_id, max(abs(served_residual)) AS abs_residual
    FROM $usable_observations
    GROUP BY ALL
)
QUALIFY place <= 3
