WITH {{all_sales}}
SELECT category_name, count(*) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM all_sales WHERE category_name IS NOT NULL GROUP BY category_name
