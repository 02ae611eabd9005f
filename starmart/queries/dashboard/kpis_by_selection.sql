WITH {{primary_sales}},
selections (card, year, by_category, by_product) AS (
    VALUES
        ('default', NULL, false, false), ('products', NULL, false, true),
        ('categories', 2022, true, false), ('both', 2022, true, true), ('empty', 1900, false, false)
),
grouped AS (
    SELECT card, s.*
    FROM primary_sales s
    JOIN selections chosen ON s.year = coalesce(chosen.year, (SELECT max(year) FROM primary_sales))
    WHERE (NOT by_category OR category_name IN ('Hearth Breads', 'Pickles, Jams'))
        AND (NOT by_product OR product_name IN ('Quorvane Amber Infusion', 'Tesmiro Rye Crisp'))
),
{{cards}}
SELECT
    card AS selection,
    coalesce(revenue, 0)::DOUBLE AS revenue,
    CASE WHEN line_count IS NULL THEN 0 ELSE avg_basket END AS avg_basket,
    coalesce(unique_customers, 0) AS unique_customers,
    top_product
FROM selections LEFT JOIN cards USING (card)
