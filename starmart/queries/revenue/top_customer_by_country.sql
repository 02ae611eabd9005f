WITH {{primary_sales}},
totals AS (
    SELECT year, country, company_name, coalesce(sum(line_total), 0) AS total
    FROM primary_sales
    WHERE year IS NOT NULL AND known_product IS NOT NULL
        AND country IS NOT NULL AND company_name IS NOT NULL
    GROUP BY ALL
)
SELECT year, country, company_name, total::DOUBLE AS revenue
FROM totals
QUALIFY row_number() OVER (PARTITION BY year, country ORDER BY total DESC, company_name) = 1
