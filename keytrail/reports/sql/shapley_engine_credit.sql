WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY ip, journey_num) AS engines
    FROM (SELECT DISTINCT ip, journey_num, converted, journey_value, search_engine_domain FROM journey_searches)
)
SELECT search_engine_domain, count(*) FILTER (converted) AS orders, sum(journey_value / engines) AS shapley_revenue
FROM members GROUP BY ALL
