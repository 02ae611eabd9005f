WITH {{primary_sales}},
grouped AS (SELECT known_product AS member, * FROM primary_sales),
{{forecasts}},
errors AS (
    SELECT
        member,
        avg(abs(forecast - y)) FILTER (method = 'linear') AS linear_mae,
        avg(abs(forecast - y)) FILTER (method = 'growth') AS growth_mae
    FROM forecasts JOIN months USING (member, year_month)
    WHERE holdout = 3 AND n >= 6 GROUP BY member
)
SELECT member AS product_id, linear_mae, growth_mae, method, forecast
FROM forecasts LEFT JOIN errors USING (member)
WHERE holdout = 0 AND months_ahead = 1
    AND method = CASE WHEN linear_mae - growth_mae > 0.0001 THEN 'growth' ELSE 'linear' END
