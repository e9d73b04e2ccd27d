SELECT p.ip, p.hit_time_gmt AS purchase_time, p.order_value, s.hit_time_gmt AS search_time,
    s.search_engine_domain, s.search_keyword
FROM numbered_hits p LEFT JOIN journey_searches s ON s.credited AND s.ip = p.ip AND s.journey_num = p.journey_num
WHERE p.is_purchase
