WITH trained AS (
    SELECT feature, avg(x) AS centre, stddev_samp(x) AS spread, min(x) AS low, max(x) AS high
    FROM $usable_observations UNPIVOT (x FOR feature IN (x0, x1, x2))
    GROUP BY feature
),
asked AS (
    SELECT date_trunc('week', requested_at AT TIME ZONE 'UTC')::DATE AS week_start, feature, x
    FROM (SELECT DISTINCT * FROM $requests WHERE scorable) UNPIVOT (x FOR feature IN (x0, x1, x2))
)
SELECT week_start, feature, count(*) AS n, avg(x) AS mean,
       avg((x - centre) / spread) FILTER (low < high) AS shift,
       avg((x NOT BETWEEN low AND high)::INT) AS share_outside
FROM asked JOIN trained USING (feature)
GROUP BY ALL
