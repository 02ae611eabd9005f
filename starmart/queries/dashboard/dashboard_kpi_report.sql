WITH {{primary_sales}},
grouped AS (
    SELECT 1 AS card, * FROM primary_sales
    WHERE year = (SELECT max(year) FROM primary_sales)
        AND category_name IN ('Hearth Breads', 'Smokehouse')
),
{{cards}}
SELECT
    unnest([1, 2, 3, 4]) AS line_no,
    unnest([
        format('CA total: {:,.2f} $', round_even(coalesce(min(revenue), 0) * 100, 0) / 100),
        format(
            'Panier moyen: {:,.2f} $',
            round_even(coalesce(min(avg_basket), 0)::DECIMAL(30, 10) * 100, 0) / 100
        ),
        'Clients uniques: ' || coalesce(min(unique_customers), 0),
        'Top produit: ' || coalesce(min(top_product), 'Aucun')
    ]) AS report_line
FROM cards
