SELECT ip, journey_num, to_timestamp(min(hit_second)) AS started_at, to_timestamp(max(hit_second)) AS ended_at,
    count(*) AS hits, count(*) FILTER (is_search) AS searches,
    arg_min(search_keyword, step) AS first_keyword, arg_max(search_keyword, step) AS last_keyword,
    arg_max(search_engine_domain, step) AS last_engine, bool_or(is_purchase) AS converted, sum(order_value) AS revenue
FROM numbered_hits WHERE ip IS NOT NULL GROUP BY ALL
