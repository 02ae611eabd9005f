WITH {{all_sales}},
grouped AS (
    SELECT 'selection' AS member, * FROM all_sales
    WHERE year = 2021 AND product_name IN ('Quorvane Amber Infusion', 'Ulbreth Smoked Relish')
),
{{forecasts}}
SELECT unnest(['linear', 'growth']) AS method, year_month, y AS value, false AS is_forecast
FROM months
UNION ALL
SELECT method, year_month, forecast, true FROM forecasts WHERE holdout = 0 AND months_ahead <= 12
