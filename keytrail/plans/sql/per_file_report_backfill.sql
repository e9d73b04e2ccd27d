SELECT source_file, search_engine_domain, search_keyword, sum(revenue) AS revenue
FROM credit_variants WHERE variant = 'per_file' AND is_touch GROUP BY ALL
