WITH {{all_sales}}
SELECT
    source, known_product AS product_id, product_name,
    count(*) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM all_sales WHERE known_product IS NOT NULL GROUP BY ALL
