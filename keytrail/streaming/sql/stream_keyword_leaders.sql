WITH windowed AS (
    SELECT to_timestamp((hit_second // 21600 - unnest([0, 1, 2, 3])) * 21600) AS window_start, search_keyword
    FROM parsed_hits WHERE is_known AND hit_second IS NOT NULL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, search_keyword)::INT AS place,
    search_keyword, count(*) AS searches
FROM windowed GROUP BY window_start, search_keyword QUALIFY place <= 10
