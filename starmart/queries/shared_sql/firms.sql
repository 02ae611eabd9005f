-- Each account with the smallest account that it reaches. It needs WITH RECURSIVE.
accounts (source, customer_id, account, city, names) AS (
    SELECT 'primary', customer_id, 'primary:' || customer_id, city, [company_name, contact_name]
    FROM primary_customers
    UNION ALL
    SELECT
        'secondary', id::VARCHAR, 'secondary:' || id, city, [company, first_name || ' ' || last_name]
    FROM secondary_customers
),
marks AS (
    SELECT
        account,
        nullif(lower(regexp_replace(trim(city, ' '), ' +', ' ', 'g')), '') AS city,
        unnest(['company', 'contact']) AS kind,
        nullif(lower(regexp_replace(trim(unnest(names), ' '), ' +', ' ', 'g')), '') AS name
    FROM accounts
),
links AS (
    SELECT DISTINCT a.account, b.account AS other FROM marks a JOIN marks b USING (city, kind, name)
),
reached (account, other) AS (
    SELECT account, account FROM accounts
    UNION
    SELECT r.account, l.other FROM reached r JOIN links l ON l.account = r.other
),
firms AS (
    SELECT
        source, customer_id, min(other) AS firm_id,
        count(*) OVER (PARTITION BY min(other)) AS firm_size
    FROM accounts JOIN reached USING (account) GROUP BY source, customer_id
)
