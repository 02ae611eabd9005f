WITH {{primary_sales}},
grouped AS (SELECT known_customer AS member, * FROM primary_sales),
{{forecasts}}
SELECT member AS customer_id, first_month, last_month, month_count, slope, intercept, mean_growth
FROM fits WHERE holdout = 0
