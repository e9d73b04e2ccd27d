SELECT term, count(*) AS searches, count(*) FILTER (credited) AS orders, sum(revenue) AS revenue
FROM credit_variants WHERE variant = 'site_search' AND is_touch GROUP BY ALL
