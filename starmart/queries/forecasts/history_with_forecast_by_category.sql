WITH {{primary_sales}},
grouped AS (SELECT category_name AS member, * FROM primary_sales),
{{forecasts}}
SELECT member AS category_name, year_month, y AS value, false AS is_forecast FROM months
UNION ALL
SELECT member, year_month, forecast, true
FROM forecasts WHERE holdout = 0 AND method = 'growth' AND months_ahead <= 12
