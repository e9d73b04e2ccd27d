WITH members AS (
    SELECT ip, journey_num, journey_value, search_engine_domain, search_keyword, bool_or(credited) AS closes
    FROM journey_searches WHERE converted GROUP BY ALL
)
SELECT search_engine_domain, search_keyword,
    count(*) FILTER (closes) AS closed_orders, count(*) FILTER (NOT closes) AS assisted_orders,
    sum(if(closes, journey_value, 0)) AS closed_revenue, sum(if(closes, 0, journey_value)) AS assisted_revenue
FROM members GROUP BY ALL
