WITH {{primary_sales}},
grouped AS (SELECT known_product AS member, * FROM primary_sales),
{{forecasts}}
SELECT member AS product_id, months_ahead, year_month, forecast
FROM forecasts WHERE holdout = 0 AND method = 'linear' AND months_ahead <= 12
