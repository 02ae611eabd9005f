SELECT
    row_number() OVER (ORDER BY customer_id) AS customer_key,
    customer_id, company_name, contact_name, country, city, region_name AS region
FROM primary_customers
