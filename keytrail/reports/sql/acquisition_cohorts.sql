WITH firsts AS (
    SELECT ip, arg_min(search_engine_domain, step) AS engine, min(hit_second) AS since, min(hit_week) AS cohort_week
    FROM timed_journeys WHERE is_search AND ip IS NOT NULL GROUP BY ip
), members AS (
    SELECT *, count(*) OVER (PARTITION BY engine, cohort_week) AS cohort_size FROM firsts
)
SELECT engine AS search_engine_domain, cohort_week, ((hit_week - cohort_week) // 7)::INT AS week_no, cohort_size,
    count(DISTINCT ip) AS active, count(DISTINCT ip) FILTER (is_purchase) AS buyers, sum(order_value) AS revenue
FROM members JOIN timed_journeys USING (ip) WHERE hit_second >= since GROUP BY ALL
