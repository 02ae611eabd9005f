SELECT
    row_number() OVER (ORDER BY date) AS time_key,
    date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
FROM (SELECT DISTINCT order_date::DATE AS date FROM primary_orders WHERE order_date IS NOT NULL)
