WITH latest AS (
    SELECT request_id, label
    FROM outcomes
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY reported_at DESC, outcome_id DESC
    ) = 1
),
joined AS (
    SELECT requested_at, scorable,
           CASE WHEN scorable AND isfinite(label)
                THEN label - (1.5 * x0 + 0.3 * x1 - 0.7 * x2 + 2) END AS r
    FROM (SELECT DISTINCT * FROM $requests) LEFT JOIN latest USING (request_id)
)
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_day, count(*) AS n_requests,
       count(*) FILTER (scorable) AS n_scored, count(r) AS n_evaluated,
       sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae
FROM joined
GROUP BY request_day
