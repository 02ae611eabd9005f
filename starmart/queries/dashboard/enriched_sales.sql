WITH {{primary_sales}}
SELECT
    order_id, product_id, product_name, list_price::DOUBLE AS list_price, category_name,
    year, month, year_month, line_total::DOUBLE AS line_total
FROM primary_sales
