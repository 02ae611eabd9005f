-- The KPI cards for each `card` of the lines in `grouped`.
cards AS (
    SELECT totals.*, best.top_product
    FROM (
        SELECT
            card,
            count(*) AS line_count,
            coalesce(sum(line_total), 0) AS revenue,
            sum(line_total)::DOUBLE / count(line_total) AS avg_basket,
            (100 * sum(discount))::DOUBLE / count(discount) AS mean_discount_pct,
            count(DISTINCT source || ':' || known_customer) AS unique_customers
        FROM grouped GROUP BY card
    ) totals
    LEFT JOIN (
        SELECT card, product_name AS top_product
        FROM grouped WHERE product_name IS NOT NULL
        GROUP BY card, product_name
        QUALIFY 1 = row_number() OVER (
            PARTITION BY card ORDER BY coalesce(sum(line_total), 0) DESC, product_name
        )
    ) best ON best.card IS NOT DISTINCT FROM totals.card
)
