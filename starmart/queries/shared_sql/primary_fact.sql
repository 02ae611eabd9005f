{{primary_sales}},
-- A key is the rank of the id in its whole table.
primary_fact AS (
    SELECT
        s.order_id, s.order_date,
        t.key AS time_key, c.key AS customer_key, p.key AS product_key,
        e.key AS employee_key, v.key AS shipper_key,
        s.quantity::DOUBLE AS quantity, s.unit_price::DOUBLE AS unit_price,
        s.discount::DOUBLE AS discount, s.line_total::DOUBLE AS line_total
    FROM primary_sales s
    LEFT JOIN (
        SELECT DISTINCT order_date::DATE AS id, dense_rank() OVER (ORDER BY order_date::DATE) AS key
        FROM primary_orders WHERE order_date IS NOT NULL
    ) t ON t.id = s.order_date
    LEFT JOIN (SELECT customer_id AS id, rank() OVER (ORDER BY customer_id) AS key FROM primary_customers) c
        ON c.id = s.known_customer
    LEFT JOIN (SELECT product_id AS id, rank() OVER (ORDER BY product_id) AS key FROM primary_products) p
        ON p.id = s.known_product
    LEFT JOIN (SELECT employee_id AS id, rank() OVER (ORDER BY employee_id) AS key FROM primary_employees) e
        ON e.id = s.known_employee
    LEFT JOIN (SELECT shipper_id AS id, rank() OVER (ORDER BY shipper_id) AS key FROM primary_shippers) v
        ON v.id = s.known_shipper
)
