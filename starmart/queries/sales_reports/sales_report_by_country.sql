WITH {{all_sales}}
SELECT country, count(*) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM all_sales WHERE country IS NOT NULL GROUP BY country
