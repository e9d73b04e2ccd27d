SELECT ip, hit_time_gmt, event_list, is_purchase FROM flagged_hits
