SELECT ip, hit_time_gmt, referrer, product_list, is_purchase, journey_num FROM numbered_hits
