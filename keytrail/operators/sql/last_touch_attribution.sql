SELECT ip, hit_time_gmt, search_engine_domain, search_keyword, credited,
    if(credited, purchase_time, NULL) AS purchase_time, if(credited, purchase_list, NULL) AS product_list, revenue
FROM journey_searches
