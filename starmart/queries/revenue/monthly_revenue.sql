WITH {{primary_sales}}
SELECT
    year_month,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(line_total), 0)::DOUBLE AS revenue,
    avg(line_total) AS avg_basket,
    revenue / order_count AS avg_order_value
FROM primary_sales WHERE year_month IS NOT NULL GROUP BY year_month
