WITH {{primary_sales}},
counted AS (
    SELECT * FROM primary_sales
    WHERE year IS NOT NULL AND known_customer IS NOT NULL AND known_product IS NOT NULL
),
best_customer AS (
    SELECT company_name, coalesce(sum(line_total), 0) AS revenue
    FROM counted WHERE company_name IS NOT NULL
    GROUP BY company_name ORDER BY revenue DESC, company_name LIMIT 1
),
totals AS (
    SELECT coalesce(sum(line_total), 0) AS revenue, coalesce(avg(discount) * 100, 0) AS pct FROM counted
)
SELECT
    'kpi' AS section, 1 AS row_no,
    format('CA total = {:,.2f} $', round_even(revenue * 100, 0) / 100) AS label,
    revenue::DOUBLE AS amount
FROM totals
UNION ALL
SELECT 'kpi', 2, 'Meilleur client = ' || coalesce(min(company_name), 'Aucun'), min(revenue)
FROM best_customer
UNION ALL
SELECT
    'kpi', 3, format('Remise moyenne = {:.2f} %', round_even(pct::DECIMAL(30, 10) * 100, 0) / 100), pct
FROM totals
UNION ALL
SELECT 'year', row_number() OVER (ORDER BY year)::INT, year::VARCHAR, coalesce(sum(line_total), 0)
FROM counted GROUP BY year
UNION ALL
SELECT
    'product',
    row_number() OVER (ORDER BY coalesce(sum(line_total), 0) DESC, product_name)::INT AS row_no,
    product_name, coalesce(sum(line_total), 0)
FROM counted WHERE product_name IS NOT NULL GROUP BY product_name QUALIFY row_no <= 10
