SELECT search_engine_domain, search_engine_domain IN (SELECT engine_domain FROM search_engines) AS listed,
    count(*) AS searches, count(DISTINCT search_keyword) FILTER (is_known) AS keywords,
    count(*) FILTER (credited) AS orders, sum(revenue) AS revenue,
    sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share
FROM journey_searches GROUP BY search_engine_domain
