SELECT kind, week_start, count(*) AS n, avg(r) AS bias, sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae
FROM (
    SELECT coalesce(nullif(lower(trim(kind, ' ')), ''), 'unknown') AS kind, served_residual AS r,
           date_trunc('week', observed_at AT TIME ZONE 'UTC')::DATE AS week_start
    FROM $usable_observations LEFT JOIN sources USING (source_id)
    WHERE observed_at IS NOT NULL
)
GROUP BY CUBE (kind, week_start)
HAVING count(*) > 0
