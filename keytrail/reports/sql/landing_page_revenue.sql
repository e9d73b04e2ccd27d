SELECT search_engine_domain, pagename, count(*) AS searches,
    count(DISTINCT search_keyword) FILTER (is_known) AS keywords,
    count(*) FILTER (credited) AS orders, sum(revenue) AS revenue
FROM credit_variants WHERE variant = 'landing' AND is_touch GROUP BY ALL
