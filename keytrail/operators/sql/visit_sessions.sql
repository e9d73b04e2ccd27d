SELECT ip, visit_no, to_timestamp(min(hit_second)) AS started_at, to_timestamp(max(hit_second)) AS ended_at,
    count(*) AS hits, count(*) FILTER (is_search) AS searches, count(*) FILTER (is_purchase) AS orders,
    sum(order_value) AS revenue
FROM visit_hits GROUP BY ALL
