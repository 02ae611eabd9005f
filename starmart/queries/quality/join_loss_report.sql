WITH {{primary_sales}}
SELECT
    order_date IS NOT NULL AS has_date,
    known_customer IS NOT NULL AS has_customer,
    known_product IS NOT NULL AS has_product,
    count(*) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM primary_sales GROUP BY ALL
