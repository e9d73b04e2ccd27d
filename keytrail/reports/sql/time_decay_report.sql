WITH weighted AS (
    SELECT *, if(ip IS NULL, 0, sum(order_value) OVER journey) AS journey_value,
        pow(0.5, (max(hit_second) FILTER (is_search) OVER journey - hit_second) / 604800) AS weight
    FROM timed_journeys
    WINDOW journey AS (PARTITION BY ip, journey_num)
), shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY ip, journey_num) AS share FROM weighted WHERE is_search
)
SELECT search_engine_domain, search_keyword, sum(journey_value * share) AS revenue FROM shares GROUP BY ALL
