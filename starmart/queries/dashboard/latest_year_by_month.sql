WITH {{primary_sales}}
SELECT year_month, coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM primary_sales WHERE year = (SELECT max(year) FROM primary_sales)
GROUP BY year_month ORDER BY year_month
