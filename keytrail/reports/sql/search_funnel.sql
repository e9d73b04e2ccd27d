WITH searched AS (
    SELECT *, min(hit_second) FILTER (is_search) OVER (PARTITION BY ip, journey_num) AS search_at
    FROM timed_journeys WHERE ip IS NOT NULL
), viewed AS (
    SELECT *, min(hit_second) FILTER ('2' IN codes AND hit_second >= search_at)
        OVER (PARTITION BY ip, journey_num) AS view_at
    FROM searched
), carted AS (
    SELECT *, min(hit_second) FILTER ('12' IN codes AND hit_second >= view_at)
        OVER (PARTITION BY ip, journey_num) AS cart_at
    FROM viewed
), journeys AS (
    SELECT ip, journey_num, view_at, cart_at, arg_min(search_engine_domain, step) AS search_engine_domain,
        min(hit_second) FILTER ('11' IN codes AND hit_second >= cart_at) AS checkout_at,
        bool_or(is_purchase) AS converted
    FROM carted WHERE search_at IS NOT NULL GROUP BY ALL
)
SELECT search_engine_domain, count(*) AS journeys, count(view_at) AS viewed, count(cart_at) AS carted,
    count(checkout_at) AS checked_out, count(checkout_at) FILTER (converted) AS bought
FROM journeys GROUP BY ALL
