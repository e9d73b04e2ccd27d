SELECT search_keyword, category, product_name, count(DISTINCT hit_id) AS orders, sum(quantity) AS units,
    sum(l.revenue) AS revenue
FROM journey_searches JOIN list_lines l ON l.product_list = purchase_list
WHERE credited AND status = 'ok' GROUP BY ALL
