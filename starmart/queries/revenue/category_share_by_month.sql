WITH {{primary_sales}},
totals AS (
    SELECT year_month, category_name, coalesce(sum(line_total), 0) AS total
    FROM primary_sales WHERE year_month IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL
)
SELECT
    year_month, category_name, total::DOUBLE AS revenue,
    total / nullif(sum(total) OVER (PARTITION BY year_month), 0) AS share
FROM totals
