WITH {{primary_sales}}
SELECT order_id, order_date, product_id, product_name, category_name, line_total::DOUBLE AS line_total
FROM primary_sales WHERE year = 2023 AND category_name IN ('Pickles, Jams', 'Smokehouse')
