SELECT search_engine_domain, search_keyword, sum(revenue) AS revenue FROM journey_searches GROUP BY ALL
