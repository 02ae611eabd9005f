WITH line_checks AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM primary_orders)) AS unknown_order,
        count(*) FILTER (product_id NOT IN (SELECT product_id FROM primary_products)) AS unknown_product,
        count(*) FILTER (quantity IS NULL OR unit_price IS NULL OR discount IS NULL) AS null_measure,
        count(*) FILTER (discount < 0 OR discount > 1) AS discount_out_of_range,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM primary_order_details)) AS repeated_line
    FROM primary_order_details
),
order_checks AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM primary_order_details))
            AS order_without_lines,
        count(*) FILTER (order_date IS NULL) AS null_order_date,
        count(*) FILTER (customer_id IS NULL OR employee_id IS NULL OR ship_via IS NULL)
            AS null_reference,
        count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM primary_customers))
            AS unknown_customer,
        count(employee_id) FILTER (employee_id NOT IN (SELECT employee_id FROM primary_employees))
            AS unknown_employee,
        count(ship_via) FILTER (ship_via NOT IN (SELECT shipper_id FROM primary_shippers))
            AS unknown_shipper
    FROM primary_orders
),
product_checks AS (
    SELECT
        count(*) AS checked_rows,
        count(category_id) FILTER (category_id NOT IN (SELECT category_id FROM primary_categories))
            AS unknown_category
    FROM primary_products
)
SELECT check_name, checked_rows, failing_rows
FROM (FROM line_checks UNION ALL BY NAME FROM order_checks UNION ALL BY NAME FROM product_checks)
UNPIVOT (failing_rows FOR check_name IN (* EXCLUDE (checked_rows)))
