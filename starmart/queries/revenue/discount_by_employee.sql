WITH {{primary_sales}}
SELECT
    known_employee AS employee_id, year,
    count(*) AS line_count,
    coalesce(sum(line_total), 0)::DOUBLE AS revenue,
    avg(discount) * 100 AS mean_discount_pct
FROM primary_sales
WHERE year IS NOT NULL AND known_customer IS NOT NULL
    AND known_product IS NOT NULL AND known_employee IS NOT NULL
GROUP BY ALL
