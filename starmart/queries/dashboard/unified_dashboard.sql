WITH {{all_sales}},
selected AS (
    SELECT * REPLACE (source || ':' || known_customer AS known_customer) FROM all_sales
    WHERE year = (SELECT max(year) FROM all_sales)
        AND category_name IN ('Hot Brews', 'Smokehouse', 'Tinned Stews')
),
{{dashboard_sections}}
