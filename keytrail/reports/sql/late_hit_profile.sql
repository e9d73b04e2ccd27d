WITH main_days AS (
    SELECT source_file, hit_date AS main_day FROM valued_hits WHERE hit_date IS NOT NULL GROUP BY source_file, hit_date
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, hit_date DESC) = 1
)
SELECT (main_day - hit_date)::INT AS days_late, count(*) AS hits, count(DISTINCT source_file) AS files,
    count(*) FILTER (is_purchase) AS orders, sum(order_value) AS revenue
FROM valued_hits JOIN main_days USING (source_file) WHERE hit_date IS NOT NULL GROUP BY ALL
