SELECT ip, if(is_last, journey_num, -1) AS journey_num, is_search, is_purchase, referrer, product_list
FROM (SELECT *, step = max(step) OVER (PARTITION BY ip, journey_num, is_search) AS is_last FROM numbered_hits)
WHERE is_last OR is_search
