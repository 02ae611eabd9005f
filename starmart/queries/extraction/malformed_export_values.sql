WITH {{typed_exports}},
malformed (table_name, row_id, column_name, raw_value) AS (
    SELECT 'secondary_order_details', id, 'quantity', raw_quantity
    FROM export_lines WHERE bad_quantity
    UNION ALL
    SELECT 'secondary_order_details', id, 'unit_price', raw_unit_price
    FROM export_lines WHERE bad_unit_price
    UNION ALL
    SELECT 'secondary_order_details', id, 'discount', raw_discount
    FROM export_lines WHERE bad_discount
    UNION ALL
    SELECT 'secondary_orders', order_id, 'order_date', raw_order_date
    FROM export_orders WHERE order_date IS NULL AND trim(raw_order_date, ' ') NOT IN ('', 'NaN')
    UNION ALL
    SELECT 'secondary_orders', order_id, 'shipper_id', raw_shipper_id
    FROM export_orders WHERE shipper_id IS NULL AND trim(raw_shipper_id, ' ') NOT IN ('', 'NaN')
    UNION ALL
    SELECT 'secondary_products', id, 'list_price', raw_list_price
    FROM export_products WHERE list_price IS NULL AND trim(raw_list_price, ' ') NOT IN ('', 'NaN')
)
SELECT *, count(*) AS copies FROM malformed GROUP BY ALL
