WITH totals AS (
    SELECT search_engine_domain, search_keyword, round(sum(revenue::DECIMAL(30, 7)), 2)::DOUBLE AS revenue
    FROM journey_searches WHERE is_known GROUP BY ALL
)
SELECT search_engine_domain,
    row_number() OVER (PARTITION BY search_engine_domain ORDER BY revenue DESC, search_keyword)::INT AS place,
    search_keyword, revenue
FROM totals WHERE revenue > 0 QUALIFY place <= 10
