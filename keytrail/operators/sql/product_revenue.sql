SELECT ip, hit_time_gmt, product_no, category, product_name, quantity, price, event_codes, status, revenue
FROM flagged_hits h JOIN list_lines l ON l.product_list IS NOT DISTINCT FROM h.product_list
WHERE is_purchase
