WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS orders
    FROM (
        SELECT DISTINCT hit_id, product_name FROM valued_hits JOIN list_lines USING (product_list)
        WHERE is_purchase AND revenue > 0 AND product_name IS NOT NULL
    )
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS together,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT hit_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.hit_id = b.hit_id AND a.product_name < b.product_name
GROUP BY product_a, product_b, orders_a, orders_b HAVING together >= 2
