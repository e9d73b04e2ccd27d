SELECT ip, journey_num, referrer FROM rank_hits WHERE is_search
