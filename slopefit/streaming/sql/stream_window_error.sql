SELECT window_start, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       sqrt(avg(served_residual ** 2) FILTER (NOT late)) AS rmse,
       avg(abs(served_residual)) FILTER (NOT late) AS mae
FROM (
    SELECT served_residual,
           epoch_us(received_at) - epoch_us(observed_at) > epoch_us(INTERVAL 48 HOURS) AS late,
           time_bucket(INTERVAL 6 HOURS, observed_at AT TIME ZONE 'UTC')
               - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM $usable_observations
    WHERE observed_at IS NOT NULL
)
GROUP BY window_start
