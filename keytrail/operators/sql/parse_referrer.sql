WITH engines AS (
    SELECT url AS referrer, domain AS search_engine_domain, coalesce(keyword_param, 'q') AS keyword_param
    FROM url_domains LEFT JOIN search_engines ON engine_domain = domain
    WHERE url IN (SELECT referrer FROM flagged_hits WHERE is_search)
)
SELECT engines.*, coalesce(cleaned, '<error>') AS search_keyword
FROM engines LEFT JOIN url_params ON url = referrer AND param_name = keyword_param
