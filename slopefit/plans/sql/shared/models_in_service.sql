SELECT *
FROM $usable_models
WHERE released_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY width ORDER BY released_at DESC, model_id DESC) = 1
