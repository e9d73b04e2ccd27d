SELECT a.search_keyword AS from_keyword, b.search_keyword AS to_keyword, count(*) AS reformulations,
    count(DISTINCT a.ip) AS visitors, count(*) FILTER (b.credited) AS orders, sum(b.revenue) AS revenue
FROM journey_searches a
JOIN journey_searches b ON b.ip = a.ip AND b.journey_num = a.journey_num AND b.search_no = a.search_no + 1
WHERE a.is_known AND b.is_known AND a.search_keyword != b.search_keyword AND b.hit_second - a.hit_second <= 1800
GROUP BY ALL
