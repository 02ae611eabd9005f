-- Every primary line with what is known of its order, customer, product, employee and shipper.
primary_sales AS (
    SELECT
        'primary' AS source, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount,
        l.unit_price::DECIMAL(20, 4) * l.quantity * (1 - l.discount) AS line_total,
        o.order_date::DATE AS order_date,
        year(o.order_date)::INT AS year,
        month(o.order_date)::INT AS month,
        date_trunc('month', o.order_date)::DATE AS year_month,
        c.customer_id AS known_customer, c.company_name, c.country,
        p.product_id AS known_product, p.product_name, p.unit_price AS list_price, k.category_name,
        e.employee_id AS known_employee, e.first_name, e.last_name, e.title,
        s.shipper_id AS known_shipper, s.company_name AS shipper_name
    FROM primary_order_details l
    LEFT JOIN primary_orders o ON o.order_id = l.order_id
    LEFT JOIN primary_customers c ON c.customer_id = o.customer_id
    LEFT JOIN primary_products p ON p.product_id = l.product_id
    LEFT JOIN primary_categories k ON k.category_id = p.category_id
    LEFT JOIN primary_employees e ON e.employee_id = o.employee_id
    LEFT JOIN primary_shippers s ON s.shipper_id = o.ship_via
)
