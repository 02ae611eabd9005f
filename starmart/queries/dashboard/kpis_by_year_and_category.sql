WITH {{primary_sales}},
grouped AS (
    SELECT struct_pack(grain := 'category', year, category_name) AS card, *
    FROM primary_sales WHERE year IS NOT NULL AND category_name IS NOT NULL
    UNION ALL
    SELECT struct_pack(grain := 'year', year, category_name := NULL::VARCHAR), *
    FROM primary_sales WHERE year IS NOT NULL
),
{{cards}}
SELECT card.*, revenue::DOUBLE AS revenue, avg_basket, unique_customers, top_product FROM cards
