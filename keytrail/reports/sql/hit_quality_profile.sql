WITH distinct_rows AS (SELECT source_file, count(*) AS kinds FROM (SELECT DISTINCT * FROM hits) GROUP BY ALL)
SELECT source_file, count(*) AS hits, count(*) - any_value(kinds) AS repeated_rows,
    count(*) FILTER (ip IS NULL) AS null_ips, count(*) FILTER (hit_second IS NULL) AS untimed,
    count(*) FILTER (coalesce(referrer, '') = '') AS no_referrer,
    count(*) FILTER (lists_purchase AND NOT is_purchase) AS missed_purchases,
    count(*) FILTER (is_malformed_order) AS malformed_orders
FROM valued_hits JOIN distinct_rows USING (source_file) GROUP BY source_file
