WITH {{all_sales}},
names AS (
    SELECT year_month, company_name, coalesce(sum(line_total), 0) AS total FROM all_sales
    WHERE year_month IS NOT NULL AND company_name IS NOT NULL AND known_product IS NOT NULL
    GROUP BY ALL
)
SELECT year_month, company_name, total::DOUBLE AS revenue FROM names
QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY total DESC, company_name) = 1
