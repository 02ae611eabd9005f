{{months}},
-- Both models of each series, fitted to all of it and without its last three or six months.
fits AS (
    SELECT
        member, holdout,
        min(year_month) AS first_month,
        max(year_month) AS last_month,
        count(*)::INT AS month_count,
        CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(y, t) END AS slope,
        CASE WHEN count(*) = 1 THEN min(y) ELSE regr_intercept(y, t) END AS intercept,
        avg(rate) AS mean_growth,
        arg_max(y, t) AS last_y
    FROM (SELECT *, unnest([0, 3, 6]) AS holdout FROM months)
    WHERE t < n - holdout
    GROUP BY member, holdout
),
forecasts AS (
    SELECT
        member, holdout, month_count, h::INT AS months_ahead,
        (last_month + to_months(h::INT))::DATE AS year_month,
        unnest(['linear', 'growth']) AS method,
        greatest(0, unnest([
            slope * (month_count - 1 + h) + intercept, last_y * pow(1 + mean_growth, h)
        ])) AS forecast
    FROM (SELECT *, unnest(range(1, 25)) AS h FROM fits)
)
