WITH purchases AS (
    SELECT *, ip IS NOT NULL AND count(*) FILTER (is_search) OVER (PARTITION BY ip, journey_num) > 0 AS credited
    FROM numbered_hits QUALIFY is_purchase
)
SELECT ip, hit_time_gmt, product_no, product,
    CASE WHEN field_count < 4 THEN 'too_few_fields'
        WHEN quantity IS NULL THEN 'bad_quantity' ELSE 'bad_price' END AS reason,
    credited
FROM purchases JOIN list_lines USING (product_list) WHERE status = 'malformed'
