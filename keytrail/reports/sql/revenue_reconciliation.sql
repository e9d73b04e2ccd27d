WITH purchases AS (
    SELECT hit_date AS purchase_date, order_value,
        CASE WHEN ip IS NULL THEN 'no_ip'
            WHEN bool_or(is_search) OVER (PARTITION BY ip, journey_num) THEN 'credited'
            WHEN bool_or(is_search) OVER (PARTITION BY ip ORDER BY step) THEN 'earlier_search'
            ELSE 'no_search' END AS outcome
    FROM numbered_hits QUALIFY is_purchase
)
SELECT purchase_date, outcome, count(*) AS orders, sum(order_value) AS revenue FROM purchases GROUP BY ALL
