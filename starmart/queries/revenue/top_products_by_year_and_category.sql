WITH {{primary_sales}},
totals AS (
    SELECT year, category_name, product_name, coalesce(sum(line_total), 0) AS total
    FROM primary_sales
    WHERE year IS NOT NULL AND category_name IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    year, category_name,
    row_number() OVER (
        PARTITION BY year, category_name ORDER BY total DESC, product_name
    )::INT AS revenue_rank,
    product_name, total::DOUBLE AS revenue
FROM totals QUALIFY revenue_rank <= 10
