SELECT search_engine_domain, search_engine_domain IN (SELECT engine_domain FROM search_engines) AS listed,
    keyword_param, count(*) AS searches
FROM parsed_hits WHERE is_search GROUP BY search_engine_domain, keyword_param
