WITH {{primary_sales}},
selected AS (SELECT * FROM primary_sales WHERE year = (SELECT max(year) FROM primary_sales)),
{{dashboard_sections}}
