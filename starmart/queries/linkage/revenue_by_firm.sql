WITH RECURSIVE {{firms}},
account_revenue AS (
    WITH {{all_sales}}
    SELECT
        source, known_customer AS customer_id, company_name,
        count(*) AS lines, coalesce(sum(line_total), 0) AS total
    FROM all_sales GROUP BY ALL
)
SELECT
    firm_id, firm_size,
    any_value(company_name ORDER BY total DESC, company_name) AS company_name,
    sum(lines)::BIGINT AS line_count, sum(total)::DOUBLE AS revenue
FROM firms JOIN account_revenue USING (source, customer_id)
GROUP BY firm_id, firm_size
