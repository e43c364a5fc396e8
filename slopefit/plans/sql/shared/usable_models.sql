SELECT *, len(coefficients) AS width,
       coefficients[1] AS w0, coefficients[2] AS w1, coefficients[3] AS w2
FROM saved_models
WHERE isfinite(intercept)
  AND len(list_filter(coefficients, lambda c: isfinite(c))) = len(coefficients)
