-- The cards and the three charts of the lines in `selected`.
labelled AS (
    SELECT
        unnest(['month', 'product', 'category']) AS section,
        unnest([strftime(year_month, '%Y-%m'), product_name, category_name]) AS label,
        line_total
    FROM selected
),
charts AS (
    SELECT section, label, coalesce(sum(line_total), 0) AS revenue
    FROM labelled WHERE label IS NOT NULL GROUP BY section, label
)
SELECT
    section,
    row_number() OVER (
        PARTITION BY section ORDER BY CASE section WHEN 'product' THEN revenue END DESC, label
    )::INT AS row_no,
    label,
    revenue::DOUBLE AS amount,
    CASE section WHEN 'category'
        THEN revenue / nullif(sum(revenue) OVER (PARTITION BY section), 0) END AS share
FROM charts
QUALIFY section <> 'product' OR row_no <= 10
UNION ALL
SELECT
    'kpi', unnest([1, 2, 3]), unnest(['revenue', 'avg_basket', 'unique_customers']),
    unnest([
        coalesce(sum(line_total), 0)::DOUBLE,
        CASE count(*) WHEN 0 THEN 0 ELSE avg(line_total) END,
        count(DISTINCT known_customer)
    ]),
    NULL
FROM selected
