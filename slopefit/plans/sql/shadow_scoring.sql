WITH releases AS (
    SELECT *, row_number() OVER (ORDER BY released_at DESC, model_id DESC) AS age
    FROM $usable_models
    WHERE width = 3 AND released_at IS NOT NULL
),
shifts AS (
    SELECT requested_at, older.model_id AS old_model_id, newer.model_id AS new_model_id,
           CASE WHEN scorable
                THEN (newer.w0 * x0 + newer.w1 * x1 + newer.w2 * x2 + newer.intercept)
                   - (older.w0 * x0 + older.w1 * x1 + older.w2 * x2 + older.intercept) END AS shift
    FROM (SELECT DISTINCT * FROM $requests)
    JOIN releases AS newer ON newer.age = 1
    JOIN releases AS older ON older.age = 2
)
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_day, old_model_id, new_model_id,
       count(*) AS n_requests, count(shift) AS n_scored, avg(shift) AS mean_shift,
       avg(abs(shift)) AS mean_abs_shift, max(abs(shift)) AS max_abs_shift
FROM shifts
GROUP BY request_day, old_model_id, new_model_id
