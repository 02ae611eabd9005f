WITH {{all_sales}}
SELECT
    source, known_customer AS customer_id, company_name,
    count(*) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM all_sales WHERE known_customer IS NOT NULL GROUP BY ALL
