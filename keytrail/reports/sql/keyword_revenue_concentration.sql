WITH totals AS (
    SELECT search_keyword, round(sum(revenue::DECIMAL(30, 7)), 2) AS amount
    FROM journey_searches WHERE is_known GROUP BY ALL
)
SELECT search_keyword, amount::DOUBLE AS revenue, row_number() OVER ranking AS place,
    sum(amount) OVER ranking::DOUBLE AS running_revenue,
    running_revenue / nullif(sum(amount) OVER (), 0) AS running_share
FROM totals
WINDOW ranking AS (ORDER BY amount DESC, search_keyword)
