-- Every search with its place among its journey's searches, the journey's purchase, and what it earns.
SELECT s.*, p.step IS NOT NULL AS converted, coalesce(p.order_value, 0) AS journey_value,
    p.hit_time_gmt AS purchase_time, p.hit_second AS purchase_second, p.hit_week AS purchase_week,
    p.product_list AS purchase_list,
    row_number() OVER (journey ORDER BY s.step) AS search_no, count(*) OVER journey AS search_count,
    converted AND search_no = search_count AS credited, if(credited, journey_value, 0) AS revenue
FROM numbered_hits s
LEFT JOIN numbered_hits p ON p.is_purchase AND p.ip = s.ip AND p.journey_num = s.journey_num
WHERE s.is_search
WINDOW journey AS (PARTITION BY s.ip, s.journey_num)
