WITH {{primary_sales}},
grouped AS (SELECT category_name AS member, * FROM primary_sales),
{{months}},
seasons AS (
    SELECT member, month(year_month) AS season, avg(t) AS mean_t, avg(y) AS mean_y
    FROM months WHERE n >= 24 GROUP BY ALL
),
slopes AS (
    SELECT
        member, n, max(year_month) AS last_month,
        sum((t - mean_t) * (y - mean_y)) / sum((t - mean_t) * (t - mean_t)) AS slope
    FROM months JOIN seasons USING (member) WHERE season = month(year_month) GROUP BY ALL
),
ahead AS (
    SELECT *, (last_month + to_months(months_ahead))::DATE AS year_month
    FROM (SELECT *, unnest(range(1, 13))::INT AS months_ahead FROM slopes)
)
SELECT
    member AS category_name, months_ahead, year_month, slope,
    greatest(0, slope * (n - 1 + months_ahead) + mean_y - slope * mean_t) AS forecast
FROM ahead JOIN seasons USING (member) WHERE season = month(year_month)
