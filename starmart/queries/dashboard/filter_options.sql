WITH {{primary_sales}},
choices (filter_name, year, option_value) AS (
    SELECT 'year', year, year::VARCHAR FROM primary_sales
    UNION SELECT 'category', NULL, category_name FROM primary_sales
    UNION SELECT 'product', NULL, product_name FROM primary_sales
)
SELECT
    filter_name,
    row_number() OVER (PARTITION BY filter_name ORDER BY year, option_value) AS row_no,
    option_value,
    coalesce(year = max(year) OVER (), false) AS is_default
FROM choices WHERE option_value IS NOT NULL
