WITH {{primary_sales}},
grouped AS (SELECT 'all' AS member, * FROM primary_sales),
{{forecasts}}
SELECT year_month, forecast
FROM forecasts WHERE holdout = 0 AND method = 'linear' AND months_ahead <= 12
