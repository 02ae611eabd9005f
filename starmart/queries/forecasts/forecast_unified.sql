WITH {{all_sales}},
grouped AS (SELECT 'all' AS member, * FROM all_sales),
{{forecasts}}
SELECT year_month, y AS value, false AS is_forecast FROM months
UNION ALL
SELECT year_month, forecast, true
FROM forecasts WHERE holdout = 0 AND method = 'linear' AND months_ahead <= 12
