-- With hits as: delivered_hits
WITH announced AS (
    SELECT object_key, count(DISTINCT notice_id) AS notices FROM stage_arrivals GROUP BY ALL
), reports AS (
    SELECT source_file AS object_key, count(DISTINCT (search_engine_domain, search_keyword)) AS report_rows,
        sum(revenue) AS revenue, bool_or(earns_malformed) AS is_faulty
    FROM credit_variants WHERE variant = 'per_file' AND is_touch GROUP BY ALL
), judged AS (
    SELECT * REPLACE (
        CASE WHEN notices IS NULL THEN 'unnotified' WHEN status IS NULL THEN 'missing'
            WHEN status != 'accepted' THEN 'bad_file' WHEN is_faulty THEN 'bad_product' ELSE 'done' END AS status)
    FROM announced
    FULL JOIN (SELECT object_key, status FROM file_headers WHERE status != 'ignored') USING (object_key)
    LEFT JOIN reports USING (object_key)
)
SELECT object_key, coalesce(notices, 0) AS notices, status,
    if(status = 'done', coalesce(report_rows, 0), NULL) AS report_rows,
    if(status = 'done', coalesce(revenue, 0), NULL) AS revenue
FROM judged
