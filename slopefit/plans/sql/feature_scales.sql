SELECT feature_index, count(*) AS n, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_samp(x) END AS stddev,
       sqrt(avg(x * x)) AS rms, min(x) AS min_value, max(x) AS max_value,
       min(x) = max(x) AS is_constant
FROM $wide_entries
GROUP BY feature_index
