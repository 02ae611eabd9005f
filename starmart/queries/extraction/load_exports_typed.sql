WITH cells AS (
    SELECT 'secondary_order_details' AS table_name, *
    FROM (SELECT id AS row_id, COLUMNS(*)::VARCHAR FROM secondary_order_details)
    UNPIVOT (cell FOR column_name IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'secondary_orders', *
    FROM (SELECT order_id AS row_id, COLUMNS(*)::VARCHAR FROM secondary_orders)
    UNPIVOT (cell FOR column_name IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'secondary_products', *
    FROM (SELECT id AS row_id, COLUMNS(*)::VARCHAR FROM secondary_products)
    UNPIVOT (cell FOR column_name IN (* EXCLUDE (row_id)))
),
readings AS (
    SELECT
        *,
        nullif(nullif(trim(cell, ' '), ''), 'NaN') AS given,
        try_cast(regexp_extract(given, '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS as_integer,
        CASE WHEN regexp_full_match(given, '-?\d+(\.\d+)?')
            THEN try_cast(given AS DOUBLE) END AS as_number,
        CASE WHEN regexp_full_match(given, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            THEN try_cast(given AS TIMESTAMP) END AS as_time,
        CASE given WHEN 'True' THEN true WHEN 'False' THEN false END AS as_boolean
    FROM cells
),
types AS (
    SELECT
        table_name, column_name,
        CASE count(given)
            WHEN count(as_integer) THEN 'integer'
            WHEN count(as_number) THEN 'number'
            WHEN count(as_time) THEN 'time'
            WHEN count(as_boolean) THEN 'boolean'
            ELSE 'text'
        END AS stored_type
    FROM readings GROUP BY table_name, column_name HAVING count(given) > 0
)
SELECT
    table_name, row_id, column_name, stored_type,
    CASE stored_type WHEN 'integer' THEN as_integer END AS integer_value,
    CASE stored_type WHEN 'number' THEN as_number END AS number_value,
    CASE stored_type WHEN 'time' THEN as_time END AS time_value,
    CASE stored_type WHEN 'boolean' THEN as_boolean END AS boolean_value,
    CASE stored_type WHEN 'text' THEN cell END AS text_value
FROM readings JOIN types USING (table_name, column_name)
WHERE CASE stored_type WHEN 'text' THEN cell <> '' ELSE given IS NOT NULL END
