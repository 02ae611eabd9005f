WITH {{primary_sales}},
{{typed_exports}},
headers AS (
    SELECT order_id, date_trunc('month', order_date)::DATE AS year_month, count(*) AS copies
    FROM export_orders GROUP BY ALL
),
rows_read AS (
    SELECT source, year_month, line_total, false AS rejected, 1 AS copy_no, 1 AS header_copies
    FROM primary_sales
    UNION ALL
    SELECT
        'secondary', year_month, line_total, rejected,
        row_number() OVER (PARTITION BY id), coalesce(copies, 1)
    FROM export_lines LEFT JOIN headers USING (order_id)
)
SELECT
    source, year_month,
    count(*) AS read_lines,
    count(*) FILTER (rejected) AS rejected_lines,
    count(*) FILTER (NOT rejected AND copy_no > 1) AS repeated_lines,
    count(*) FILTER (NOT rejected AND copy_no = 1) AS kept_lines,
    coalesce(sum(line_total) FILTER (NOT rejected AND copy_no = 1), 0)::DOUBLE AS revenue,
    coalesce(sum(line_total * header_copies) FILTER (NOT rejected), 0)::DOUBLE AS merged_revenue
FROM rows_read GROUP BY source, year_month
