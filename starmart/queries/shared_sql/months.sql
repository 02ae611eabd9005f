-- Each `member` of the lines in `grouped`, from its first month to its last, with gaps as 0.
observed AS (
    SELECT member, year_month, coalesce(sum(line_total), 0)::DOUBLE AS y
    FROM grouped WHERE member IS NOT NULL AND year_month IS NOT NULL
    GROUP BY member, year_month
),
calendar AS (
    SELECT
        member,
        unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE AS year_month
    FROM observed GROUP BY member
),
months AS (
    SELECT
        member, year_month,
        (row_number() OVER in_order - 1)::INT AS t,
        count(*) OVER (PARTITION BY member)::INT AS n,
        o.y IS NULL AS is_filled,
        coalesce(o.y, 0) AS y,
        coalesce(coalesce(o.y, 0) / nullif(lag(o.y) OVER in_order, 0) - 1, 0) AS rate
    FROM calendar LEFT JOIN observed o USING (member, year_month)
    WINDOW in_order AS (PARTITION BY member ORDER BY year_month)
)
