SELECT
    'employee' AS dimension, employee_id AS member_id,
    row_number() OVER (ORDER BY employee_id) AS member_key,
    last_name AS member_name, first_name, title, NULL AS phone
FROM primary_employees
UNION ALL
SELECT 'shipper', shipper_id, row_number() OVER (ORDER BY shipper_id), company_name, NULL, NULL, phone
FROM primary_shippers
UNION ALL
SELECT 'category', category_id, row_number() OVER (ORDER BY category_id), category_name, NULL, NULL, NULL
FROM primary_categories
