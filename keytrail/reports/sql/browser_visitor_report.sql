SELECT search_engine_domain, search_keyword, any_value(k.revenue) AS ip_revenue, sum(v.revenue) AS browser_revenue
FROM keyword_revenue k JOIN credit_variants v USING (search_engine_domain, search_keyword)
WHERE variant = 'per_browser' GROUP BY ALL
