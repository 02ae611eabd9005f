WITH {{primary_sales}},
totals AS (
    SELECT year_month, product_name, coalesce(sum(line_total), 0) AS total
    FROM primary_sales WHERE year_month IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
)
SELECT year_month, product_name, total::DOUBLE AS revenue
FROM totals
QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY total DESC, product_name) = 1
