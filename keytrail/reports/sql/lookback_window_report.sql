WITH windows AS (SELECT *, unnest([1, 24, 168, 720]) AS window_hours FROM journey_searches)
SELECT search_engine_domain, search_keyword, window_hours,
    count(*) FILTER (credited AND purchase_second - hit_second <= window_hours * 3600) AS orders,
    sum(if(purchase_second - hit_second <= window_hours * 3600, revenue, 0)) AS revenue
FROM windows GROUP BY ALL
