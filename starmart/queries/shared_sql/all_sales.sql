{{primary_sales}},
{{typed_exports}},
-- The lines of both sources: each secondary line and header once, and no rejected line.
all_sales AS (
    SELECT * FROM primary_sales
    UNION ALL BY NAME
    SELECT
        'secondary' AS source, l.order_id, l.quantity, l.unit_price, l.discount, l.line_total,
        o.order_date,
        year(o.order_date)::INT AS year,
        date_trunc('month', o.order_date)::DATE AS year_month,
        c.id::VARCHAR AS known_customer, c.company AS company_name, c.country_region AS country,
        p.id AS known_product, p.product_name, p.category AS category_name,
        e.id AS known_employee, e.first_name, e.last_name,
        o.shipper_id AS known_shipper
    FROM (SELECT DISTINCT * FROM export_lines WHERE NOT rejected) l
    LEFT JOIN (SELECT DISTINCT * FROM export_orders) o ON o.order_id = l.order_id
    LEFT JOIN secondary_customers c ON c.id = o.customer_id
    LEFT JOIN secondary_products p ON p.id = l.product_id
    LEFT JOIN secondary_employees e ON e.id = o.employee_id
)
