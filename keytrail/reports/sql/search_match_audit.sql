WITH judged AS (
    SELECT h.is_search, host, lower(domain) AS domain, coalesce(revenue, 0) AS revenue,
        lower(domain) IN (SELECT lower(engine_domain) FROM search_engines) AS listed
    FROM numbered_hits h JOIN url_domains ON url = h.referrer LEFT JOIN journey_searches USING (hit_id)
)
SELECT CASE WHEN NOT is_search THEN 'missed' WHEN listed THEN 'listed'
        WHEN regexp_matches(host, (SELECT string_agg(engine_domain, '|') FROM search_engines)) THEN 'host_match'
        ELSE 'elsewhere' END AS verdict,
    domain, count(*) AS hits, sum(revenue) AS revenue
FROM judged WHERE is_search OR listed GROUP BY verdict, domain
