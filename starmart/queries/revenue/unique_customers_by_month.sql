WITH {{primary_sales}}
SELECT year_month, count(DISTINCT known_customer) AS unique_customers
FROM primary_sales WHERE year_month IS NOT NULL GROUP BY year_month
