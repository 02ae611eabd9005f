WITH {{primary_sales}},
grouped AS (SELECT known_customer AS card, * FROM primary_sales),
{{cards}}
SELECT
    customer_id, company_name, line_count, revenue::DOUBLE AS revenue,
    avg_basket, mean_discount_pct, top_product
FROM cards JOIN primary_customers ON customer_id = card
