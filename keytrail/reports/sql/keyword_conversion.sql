WITH totals AS (
    SELECT search_engine_domain, search_keyword, count(*) AS searches, count(DISTINCT ip) AS visitors,
        count(*) FILTER (credited) AS orders, sum(revenue) AS revenue, orders / searches AS conversion_rate
    FROM journey_searches GROUP BY search_engine_domain, search_keyword
)
SELECT *,
    if(orders = 0, 0, (
        conversion_rate + 1.96 ^ 2 / (2 * searches)
        - 1.96 * sqrt(conversion_rate * (1 - conversion_rate) / searches + 1.96 ^ 2 / (4 * searches ^ 2))
    ) / (1 + 1.96 ^ 2 / searches)) AS conversion_low,
    revenue / nullif(orders, 0) AS average_order
FROM totals
