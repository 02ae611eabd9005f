WITH {{primary_sales}},
grouped AS (SELECT known_customer AS member, * FROM primary_sales),
{{months}}
SELECT member AS customer_id, year_month, t AS period_index, y AS revenue, is_filled FROM months
