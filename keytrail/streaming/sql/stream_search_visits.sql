WITH opened AS (
    SELECT arg_min(search_engine_domain, step) AS search_engine_domain, arg_min(search_keyword, step) AS search_keyword,
        count(*) AS size, max(hit_second) - min(hit_second) AS length, sum(order_value) AS revenue
    FROM visit_hits GROUP BY ip, visit_no HAVING bool_or(is_search)
)
SELECT search_engine_domain, search_keyword, count(*) AS visits, count(*) FILTER (size = 1) AS bounces,
    sum(length)::BIGINT AS seconds, sum(revenue) AS revenue
FROM opened GROUP BY ALL
