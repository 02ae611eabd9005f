WITH {{all_sales}}
SELECT
    source, known_employee AS employee_id,
    coalesce(first_name || ' ' || last_name, first_name, last_name) AS employee_name,
    count(*) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM all_sales WHERE known_employee IS NOT NULL GROUP BY ALL
