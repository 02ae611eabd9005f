WITH {{typed_exports}},
products AS (
    SELECT 'primary' AS source, product_id, product_name, unit_price AS list_price, category_name
    FROM primary_products LEFT JOIN primary_categories USING (category_id)
    UNION ALL
    SELECT 'secondary', id, product_name, list_price, category FROM export_products
),
categories AS (
    SELECT category_name, row_number() OVER (ORDER BY category_name) AS category_key
    FROM (SELECT category_name FROM primary_categories UNION SELECT category FROM secondary_products)
    WHERE category_name IS NOT NULL
)
SELECT
    row_number() OVER (ORDER BY source, product_id) AS product_key,
    source, product_id, product_name, list_price::DOUBLE AS list_price, category_key, category_name
FROM products LEFT JOIN categories USING (category_name)
