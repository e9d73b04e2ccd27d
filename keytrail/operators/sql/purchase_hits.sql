SELECT ip, journey_num, product_list FROM rank_hits WHERE is_purchase
