SELECT search_engine_domain, search_keyword, sum(journey_value / search_count) AS linear_revenue,
    sum(journey_value * CASE WHEN search_count <= 2 THEN 1 / search_count WHEN search_no IN (1, search_count) THEN 0.4
        ELSE 0.2 / (search_count - 2) END) AS position_revenue
FROM journey_searches GROUP BY ALL
