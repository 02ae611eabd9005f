SELECT
    row_number() OVER (ORDER BY customer_id) AS customer_key, 'primary' AS source,
    customer_id, company_name, contact_name, country, city, region_name AS region
FROM primary_customers
UNION ALL
SELECT
    (SELECT count(*) FROM primary_customers) + row_number() OVER (ORDER BY id), 'secondary',
    id::VARCHAR, company, coalesce(first_name || ' ' || last_name, first_name, last_name),
    country_region, city, state_province
FROM secondary_customers
