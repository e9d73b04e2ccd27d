WITH engines AS (
    SELECT search_engine_domain, list_sort(list(purchase_second - hit_second)) AS delays
    FROM journey_searches WHERE credited AND purchase_second - hit_second IS NOT NULL GROUP BY ALL
)
SELECT search_engine_domain, len(delays) AS orders, list_avg(delays) AS mean_seconds,
    delays[(orders + 1) // 2] AS median_seconds, delays[(9 * orders + 9) // 10] AS p90_seconds,
    delays[-1] AS max_seconds
FROM engines
