SELECT search_engine_domain, search_keyword,
    count(*) FILTER (journey_num = 0) AS first_orders, sum(if(journey_num = 0, revenue, 0)) AS first_revenue,
    count(*) FILTER (journey_num > 0) AS repeat_orders, sum(if(journey_num > 0, revenue, 0)) AS repeat_revenue
FROM journey_searches WHERE credited GROUP BY ALL
