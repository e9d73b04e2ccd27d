WITH rated AS (
    SELECT *, avg(credited::INT) OVER (PARTITION BY search_engine_domain) AS engine_rate
    FROM journey_searches WHERE hit_second IS NOT NULL
)
SELECT search_engine_domain, isodow(hit_date)::INT AS weekday, (hit_second // 3600 % 24)::INT AS hour,
    count(*) AS searches, count(*) FILTER (credited) AS orders, sum(revenue) AS revenue,
    avg(credited::INT) / nullif(any_value(engine_rate), 0) AS conversion_index
FROM rated GROUP BY ALL
