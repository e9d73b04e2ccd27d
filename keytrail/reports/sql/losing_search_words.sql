WITH uses AS (
    SELECT unnest(list_distinct(string_split_regex(search_keyword, '[\s\v\x{85}\pZ]+'))) AS word, credited, revenue,
        avg(credited::INT) OVER () AS usual_rate
    FROM journey_searches WHERE is_known
), words AS (
    SELECT word, usual_rate, count(*) AS n, count(*) FILTER (credited) AS orders, sum(revenue) AS revenue,
        avg(credited::INT) AS rate
    FROM uses GROUP BY ALL
)
SELECT word, n AS searches, orders, revenue,
    (rate + 1.96 ** 2 / (2 * n) + 1.96 * sqrt(rate * (1 - rate) / n + 1.96 ** 2 / (4 * n * n)))
        / (1 + 1.96 ** 2 / n) AS conversion_high,
    n * usual_rate - orders AS missed_orders
FROM words WHERE conversion_high < usual_rate
