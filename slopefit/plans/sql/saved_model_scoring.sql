SELECT request_id, (requested_at AT TIME ZONE 'UTC')::DATE AS request_day, model_id,
       CASE WHEN scorable THEN w0 * x0 + w1 * x1 + w2 * x2 + intercept END AS prediction
FROM $requests JOIN $models_in_service ON width = 3
