WITH {{primary_sales}},
grouped AS (SELECT known_product AS member, * FROM primary_sales),
{{months}}
SELECT member AS product_id, year_month, y AS revenue, rate AS growth_rate FROM months
