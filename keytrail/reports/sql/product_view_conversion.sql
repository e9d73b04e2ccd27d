WITH journeys AS (
    SELECT ip, journey_num, product_name,
        bool_or(NOT is_purchase AND '2' IN codes) AS has_view, bool_or(is_purchase AND status = 'ok') AS has_order
    FROM numbered_hits JOIN list_lines USING (product_list)
    WHERE ip IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
)
SELECT product_name, count(*) FILTER (has_view) AS viewed, count(*) FILTER (has_order) AS bought,
    count(*) FILTER (has_view AND has_order) AS viewed_and_bought,
    viewed_and_bought / nullif(viewed, 0) AS conversion_rate
FROM journeys WHERE has_view OR has_order GROUP BY product_name
