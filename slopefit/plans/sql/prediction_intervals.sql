WITH margin AS (
    SELECT abs(served_residual) AS width
    FROM $usable_observations
    QUALIFY row_number() OVER (ORDER BY width) = (9 * (count(*) OVER () + 1) + 9) // 10
)
SELECT DISTINCT request_id,
       CASE WHEN scorable THEN 1.5 * x0 + 0.3 * x1 - 0.7 * x2 + 2 END AS prediction,
       prediction - (SELECT width FROM margin) AS lower_bound,
       prediction + (SELECT width FROM margin) AS upper_bound
FROM $requests
