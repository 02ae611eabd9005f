WITH {{primary_fact}}
SELECT * FROM primary_fact
WHERE time_key IS NOT NULL AND customer_key IS NOT NULL
    AND product_key IS NOT NULL AND line_total IS NOT NULL
