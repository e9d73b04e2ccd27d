WITH days AS (
    SELECT search_keyword, hit_date AS search_date, count(DISTINCT ip) AS visitors
    FROM parsed_hits WHERE is_known AND ip IS NOT NULL AND hit_date IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(sum(visitors) OVER (
    PARTITION BY search_keyword
    ORDER BY search_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
), 0)::BIGINT AS prior_visitors
FROM days
QUALIFY visitors >= 3 AND 7 * visitors >= 3 * prior_visitors AND search_date >= min(search_date) OVER () + 7
