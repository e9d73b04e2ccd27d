WITH days AS (
    SELECT search_engine_domain, search_keyword, hit_date AS search_date, count(*) AS searches, sum(revenue) AS revenue
    FROM journey_searches WHERE hit_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(searches) OVER past::BIGINT AS searches_7d, sum(revenue) OVER past AS revenue_7d
FROM days
WINDOW past AS (PARTITION BY search_engine_domain, search_keyword ORDER BY search_date RANGE INTERVAL 6 DAYS PRECEDING)
