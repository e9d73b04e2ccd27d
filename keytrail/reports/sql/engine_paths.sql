WITH changes AS (
    SELECT * FROM journey_searches WHERE ip IS NOT NULL
    QUALIFY search_engine_domain IS DISTINCT FROM lag(search_engine_domain)
        OVER (PARTITION BY ip, journey_num ORDER BY step)
), journeys AS (
    SELECT ip, journey_num, converted, journey_value, string_agg(search_engine_domain, ' > ' ORDER BY step) AS path
    FROM changes GROUP BY ALL
)
SELECT path, count(*) AS journeys, count(*) FILTER (converted) AS orders, sum(journey_value) AS revenue
FROM journeys GROUP BY ALL
