WITH used AS (
    SELECT * FROM numbered_hits WHERE ip IS NOT NULL AND hit_second IS NOT NULL
), abandoned AS (
    SELECT DISTINCT ip, hit_second AS t
    FROM used cart
    WHERE '12' IN codes AND hit_second + 3600 <= (SELECT max(hit_second) FROM used) AND NOT EXISTS (
        SELECT 1 FROM used later
        WHERE later.ip = cart.ip AND later.hit_second BETWEEN cart.hit_second AND cart.hit_second + 3600
            AND (later.is_purchase OR '12' IN later.codes AND later.hit_second > cart.hit_second)
    )
)
SELECT a.ip, to_timestamp(t) AS carted_at, arg_max(search_engine_domain, step) AS search_engine_domain,
    arg_max(search_keyword, step) AS search_keyword
FROM abandoned a LEFT JOIN used s ON s.ip = a.ip AND s.is_search AND s.hit_second <= t GROUP BY ALL
