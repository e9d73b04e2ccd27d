SELECT ip, hit_time_gmt, referrer, is_search FROM flagged_hits
