{{typed_exports}},
-- A plain join of the exports, in which copies multiply and ids stand in for keys.
secondary_fact AS (
    SELECT
        'secondary' AS source, l.order_id, o.order_date,
        o.customer_id AS customer_key, l.product_id AS product_key,
        o.employee_id AS employee_key, o.shipper_id AS shipper_key,
        l.quantity::DOUBLE AS quantity, l.unit_price::DOUBLE AS unit_price,
        l.discount::DOUBLE AS discount, l.line_total::DOUBLE AS line_total
    FROM export_lines l
    LEFT JOIN export_orders o ON o.order_id = l.order_id
    WHERE NOT l.rejected
)
