-- Flagged hits with an arbitrary id, and the value of the order that each places.
SELECT h.*, row_number() OVER () AS hit_id,
    if(is_purchase, coalesce(list_value, 0), 0) AS order_value,
    is_purchase AND coalesce(has_malformed, false) AS is_malformed_order
FROM flagged_hits h
LEFT JOIN (
    SELECT product_list, sum(revenue ORDER BY product_no) AS list_value, bool_or(status = 'malformed') AS has_malformed
    FROM list_lines GROUP BY product_list
) USING (product_list)
