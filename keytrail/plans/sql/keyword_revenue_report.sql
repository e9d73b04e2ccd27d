SELECT search_engine_domain, search_keyword, sum(revenue) AS revenue FROM summarize_hits GROUP BY ALL
