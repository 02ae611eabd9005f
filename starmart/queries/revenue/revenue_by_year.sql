WITH {{primary_sales}}
SELECT year, coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM primary_sales
WHERE year IS NOT NULL AND known_customer IS NOT NULL AND known_product IS NOT NULL
GROUP BY year
