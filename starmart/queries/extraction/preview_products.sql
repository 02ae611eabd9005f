SELECT * REPLACE (unit_price::DOUBLE AS unit_price)
FROM primary_products ORDER BY product_id LIMIT 10
