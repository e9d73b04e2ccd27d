WITH vocabulary AS (
    SELECT DISTINCT search_keyword
    FROM parsed_hits JOIN search_engines ON engine_domain = search_engine_domain WHERE is_known
)
SELECT channel AS domain, param_name, count(*) AS hits, count(DISTINCT cleaned) AS distinct_values,
    count(DISTINCT search_keyword) AS familiar_values
FROM hits
JOIN outside_entries USING (referrer, page_url)
JOIN url_params ON url = referrer
LEFT JOIN vocabulary ON search_keyword = cleaned
WHERE channel NOT IN (SELECT lower(engine_domain) FROM search_engines)
GROUP BY ALL HAVING familiar_values >= 3
