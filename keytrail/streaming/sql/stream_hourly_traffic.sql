SELECT to_timestamp(hit_second // 3600 * 3600) AS hour_start, search_engine_domain, count(*) AS searches,
    count(*) FILTER (NOT is_known) AS unknown_keywords
FROM parsed_hits WHERE is_search AND hit_second IS NOT NULL GROUP BY ALL
