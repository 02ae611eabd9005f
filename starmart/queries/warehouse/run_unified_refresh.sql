WITH {{all_sales}}
SELECT
    source, year,
    CASE source WHEN 'primary' THEN country ELSE nullif(country, '') END AS country,
    CASE source WHEN 'primary' THEN category_name ELSE nullif(category_name, '') END AS category_name,
    count(*) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM all_sales GROUP BY ALL
