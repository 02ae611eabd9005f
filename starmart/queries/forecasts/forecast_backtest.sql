WITH {{primary_sales}},
grouped AS (SELECT category_name AS member, * FROM primary_sales),
{{forecasts}}
SELECT
    member AS category_name, method, month_count AS train_months,
    avg(abs(forecast - y)) AS mae, avg(forecast - y) AS bias
FROM forecasts JOIN months USING (member, year_month)
WHERE holdout = 6 GROUP BY ALL
