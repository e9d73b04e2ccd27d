SELECT search_engine_domain, search_keyword,
    sum(if(search_no = 1, journey_value, 0)) AS first_touch_revenue, sum(revenue) AS last_touch_revenue
FROM journey_searches GROUP BY ALL
