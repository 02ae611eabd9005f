WITH {{primary_sales}},
grouped AS (SELECT known_customer AS member, * FROM primary_sales),
{{forecasts}}
SELECT member AS customer_id, months_ahead, year_month, forecast
FROM forecasts WHERE holdout = 0 AND method = 'growth' AND months_ahead <= 12
