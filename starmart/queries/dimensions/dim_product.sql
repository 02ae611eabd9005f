SELECT
    row_number() OVER (ORDER BY product_id) AS product_key,
    product_id, product_name, supplier_id, category_id, unit_price::DOUBLE AS list_price
FROM primary_products
