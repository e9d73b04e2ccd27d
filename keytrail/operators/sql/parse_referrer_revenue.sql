SELECT search_engine_domain, search_keyword, revenue FROM summarize_hits
