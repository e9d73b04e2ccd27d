SELECT search_engine_domain, search_keyword, any_value(k.revenue) AS standard_revenue,
    sum(v.revenue) AS any_event_revenue
FROM keyword_revenue k JOIN credit_variants v USING (search_engine_domain, search_keyword)
WHERE variant = 'any_event' GROUP BY ALL
