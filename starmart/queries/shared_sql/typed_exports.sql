-- The secondary exports with their text read as types. Copies and rejected lines are still there.
export_measures AS (
    SELECT
        id, order_id, product_id,
        quantity AS raw_quantity, unit_price AS raw_unit_price, discount AS raw_discount,
        CASE WHEN regexp_full_match(raw_quantity, ' *-?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(raw_quantity) AS DECIMAL(10, 2)) END AS quantity,
        CASE WHEN regexp_full_match(raw_unit_price, ' *-?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(raw_unit_price) AS DECIMAL(14, 4)) END AS unit_price,
        CASE WHEN regexp_full_match(raw_discount, ' *-?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(raw_discount) AS DECIMAL(5, 4)) END AS discount
    FROM secondary_order_details
),
export_lines AS (
    SELECT
        *,
        unit_price::DECIMAL(20, 4) * quantity * (1 - discount) AS line_total,
        quantity IS NULL
            AND trim(coalesce(raw_quantity, ''), ' ') NOT IN ('', 'NaN') AS bad_quantity,
        unit_price IS NULL
            AND trim(coalesce(raw_unit_price, ''), ' ') NOT IN ('', 'NaN') AS bad_unit_price,
        discount IS NULL
            AND trim(coalesce(raw_discount, ''), ' ') NOT IN ('', 'NaN') AS bad_discount,
        bad_quantity OR bad_unit_price OR bad_discount AS rejected
    FROM export_measures
),
export_orders AS (
    SELECT
        order_id, customer_id, employee_id,
        order_date AS raw_order_date, shipper_id AS raw_shipper_id,
        CASE WHEN regexp_full_match(raw_order_date, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)? *')
            THEN try_cast(trim(raw_order_date) AS TIMESTAMP)::DATE END AS order_date,
        try_cast(regexp_extract(raw_shipper_id, '^ *(-?\d+)(\.0+)? *$', 1) AS BIGINT) AS shipper_id
    FROM secondary_orders
),
export_products AS (
    SELECT
        id, product_name, category, list_price AS raw_list_price,
        CASE WHEN regexp_full_match(raw_list_price, ' *-?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(raw_list_price) AS DECIMAL(14, 4)) END AS list_price
    FROM secondary_products
)
