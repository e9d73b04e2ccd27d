SELECT referrer, product, search_engine_domain, search_keyword, coalesce(revenue, 0) AS revenue
FROM journey_join JOIN parse_referrer USING (referrer) LEFT JOIN list_lines USING (product_list)
