SELECT DISTINCT ip, to_timestamp(hit_second) AS ordered_at, product_list, order_value
FROM valued_hits WHERE is_purchase AND hit_second IS NOT NULL
