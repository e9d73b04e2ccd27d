WITH lags AS (
    SELECT *, CASE WHEN credited THEN purchase_second // 86400 - hit_second // 86400 END AS lag FROM journey_searches
), days AS (
    SELECT search_engine_domain, days_after, count(*) AS searches, count(*) FILTER (lag = days_after) AS orders
    FROM (SELECT *, unnest(range(31))::INT AS days_after FROM lags)
    WHERE hit_date + days_after < DATE '2024-03-18' AND coalesce(lag >= days_after, true)
    GROUP BY ALL
)
SELECT *,
    1 - product(1 - orders / searches) OVER (PARTITION BY search_engine_domain ORDER BY days_after) AS conversion_rate
FROM days
