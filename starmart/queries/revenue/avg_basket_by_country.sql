WITH {{primary_sales}}
SELECT year, country, avg(line_total) AS avg_basket
FROM primary_sales WHERE year IS NOT NULL AND country IS NOT NULL GROUP BY year, country
