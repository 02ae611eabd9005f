WITH {{primary_sales}},
grouped AS (
    SELECT 'selection' AS member, * FROM primary_sales
    WHERE year = 2023 AND category_name IN ('Hot Brews', 'Mill Goods')
),
{{forecasts}}
SELECT method, months_ahead, year_month, forecast FROM forecasts WHERE holdout = 0
