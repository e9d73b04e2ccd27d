-- Parsed hits with their step in the visitor's hit order, and their journey.
SELECT *, row_number() OVER hit_order AS step,
    count(*) FILTER (is_purchase) OVER (hit_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS journey_num
FROM parsed_hits
WINDOW hit_order AS (
    PARTITION BY ip
    ORDER BY hit_time_gmt NULLS FIRST, is_purchase, referrer NULLS FIRST, product_list NULLS FIRST, hit_id
)
