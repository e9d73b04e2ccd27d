WITH credits AS (
    SELECT channel, true AS is_entry, credited, revenue FROM credit_variants WHERE variant = 'channel' AND is_touch
    UNION ALL
    SELECT '(direct)', false, true, order_value
    FROM credit_variants WHERE variant = 'channel' AND buys AND NOT is_earned
)
SELECT channel, count(*) FILTER (is_entry) AS entries, count(*) FILTER (credited) AS orders, sum(revenue) AS revenue
FROM credits GROUP BY ALL
