WITH cells AS (
    SELECT 'secondary_order_details' AS table_name, column_name, trim(cell, ' ') AS cell
    FROM secondary_order_details
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (id, order_id, product_id, status_id)))
    UNION ALL
    SELECT 'secondary_orders', column_name, trim(cell, ' ')
    FROM secondary_orders
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (* EXCLUDE (order_id, employee_id, customer_id, status_id))
    )
    UNION ALL
    SELECT 'secondary_products', column_name, trim(cell, ' ')
    FROM secondary_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (id)))
),
counts AS (
    SELECT
        table_name, column_name,
        count(cells.column_name) FILTER (cell IS NULL OR cell IN ('', 'NaN')) AS missing_count,
        count(*) FILTER (cell NOT IN ('', 'NaN')) AS value_count,
        count(try_cast(regexp_extract(cell, '^(-?\d+)(\.0+)?$', 1) AS BIGINT)) AS integer_count,
        count(*) FILTER (regexp_full_match(cell, '-?\d+(\.\d+)?')) AS number_count,
        count(try_cast(cell AS TIMESTAMP)) FILTER (
            regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
        ) AS time_count,
        count(*) FILTER (cell IN ('True', 'False')) AS boolean_count
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('secondary_order_details', 'secondary_orders', 'secondary_products')
        AND data_type = 'VARCHAR'
    GROUP BY table_name, column_name
)
SELECT
    table_name, column_name,
    CASE value_count
        WHEN 0 THEN 'empty'
        WHEN integer_count THEN 'integer'
        WHEN number_count THEN 'number'
        WHEN time_count THEN 'time'
        WHEN boolean_count THEN 'boolean'
        ELSE 'text'
    END AS inferred_type,
    * EXCLUDE (table_name, column_name)
FROM counts
