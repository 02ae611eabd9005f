WITH {{all_sales}},
members (dimension, source, number, id) AS (
    SELECT 'customer', 'primary', 0::BIGINT, customer_id FROM primary_customers
    UNION SELECT 'customer', 'secondary', id, id::VARCHAR FROM secondary_customers
    UNION SELECT 'product', 'primary', product_id, NULL FROM primary_products
    UNION SELECT 'product', 'secondary', id, NULL FROM secondary_products
    UNION SELECT 'employee', 'primary', employee_id, NULL FROM primary_employees
    UNION SELECT 'employee', 'secondary', id, NULL FROM secondary_employees
    UNION SELECT 'shipper', 'primary', shipper_id, NULL FROM primary_shippers
    UNION SELECT 'shipper', 'secondary', shipper_id, NULL FROM export_orders WHERE shipper_id IS NOT NULL
),
keyed AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY source, number, id) AS key FROM members
),
order_days AS (
    SELECT order_date, row_number() OVER (ORDER BY order_date) AS time_key
    FROM (SELECT order_date FROM export_orders UNION SELECT order_date::DATE FROM primary_orders)
    WHERE order_date IS NOT NULL
)
SELECT
    s.source, s.order_id, s.order_date, d.time_key,
    c.key AS customer_key, p.key AS product_key, e.key AS employee_key, v.key AS shipper_key,
    s.quantity::DOUBLE AS quantity, s.unit_price::DOUBLE AS unit_price,
    s.discount::DOUBLE AS discount, s.line_total::DOUBLE AS line_total
FROM all_sales s
LEFT JOIN order_days d ON d.order_date = s.order_date
LEFT JOIN keyed c ON c.dimension = 'customer' AND c.source = s.source AND c.id = s.known_customer
LEFT JOIN keyed p ON p.dimension = 'product' AND p.source = s.source AND p.number = s.known_product
LEFT JOIN keyed e ON e.dimension = 'employee' AND e.source = s.source AND e.number = s.known_employee
LEFT JOIN keyed v ON v.dimension = 'shipper' AND v.source = s.source AND v.number = s.known_shipper
