SELECT ip, hit_time_gmt, product_no, product
FROM flagged_hits h JOIN list_lines l ON l.product_list IS NOT DISTINCT FROM h.product_list
WHERE is_purchase
