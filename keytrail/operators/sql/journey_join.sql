SELECT ip, journey_num, referrer, product_list FROM search_touches LEFT JOIN purchase_hits USING (ip, journey_num)
