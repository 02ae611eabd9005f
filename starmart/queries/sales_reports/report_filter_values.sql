WITH choices (report, filter_value) AS (
    SELECT 'category', category_name FROM primary_categories
    UNION SELECT 'category', category FROM secondary_products
    UNION SELECT 'country', country FROM primary_customers
    UNION SELECT 'country', country_region FROM secondary_customers
    UNION SELECT 'customer', company_name FROM primary_customers
    UNION SELECT 'customer', company FROM secondary_customers
    UNION SELECT 'product', product_name FROM primary_products
    UNION SELECT 'product', product_name FROM secondary_products
    UNION SELECT 'employee', coalesce(first_name || ' ' || last_name, first_name, last_name)
        FROM primary_employees
    UNION SELECT 'employee', coalesce(first_name || ' ' || last_name, first_name, last_name)
        FROM secondary_employees
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY filter_value) AS row_no, filter_value
FROM choices WHERE filter_value IS NOT NULL
