WITH paced AS (
    SELECT *, count(hit_second) OVER (PARTITION BY ip, hit_second // 60) AS in_minute,
        credited AND user_agent != purchase_user_agent AS crossed
    FROM credit_variants WHERE variant = 'browser' AND ip IS NOT NULL
)
SELECT ip, count(*) AS hits, count(DISTINCT user_agent) AS browsers, max(in_minute) AS peak_minute,
    count(*) FILTER (credited) AS orders, sum(revenue) AS revenue,
    count(*) FILTER (crossed) AS crossed_orders, sum(if(crossed, revenue, 0)) AS crossed_revenue
FROM paced GROUP BY ip HAVING browsers >= 5 OR peak_minute >= 20
