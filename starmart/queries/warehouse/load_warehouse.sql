WITH {{primary_sales}},
totals (table_name, row_count, amount) AS (
    SELECT 'dim_customer', count(*), NULL FROM primary_customers
    UNION ALL SELECT 'dim_product', count(*), coalesce(sum(unit_price), 0)::DOUBLE FROM primary_products
    UNION ALL SELECT 'dim_employee', count(*), NULL FROM primary_employees
    UNION ALL SELECT 'dim_shipper', count(*), NULL FROM primary_shippers
    UNION ALL SELECT 'dim_category', count(*), NULL FROM primary_categories
    UNION ALL SELECT 'dim_time', count(DISTINCT order_date::DATE), NULL FROM primary_orders
    UNION ALL SELECT 'fact_order', count(*), coalesce(sum(line_total), 0)::DOUBLE FROM primary_sales
)
SELECT
    table_name, row_count,
    CASE WHEN table_name <> 'fact_order' THEN nullif(row_count, 0) END AS max_key,
    amount
FROM totals
