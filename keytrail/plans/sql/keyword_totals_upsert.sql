-- With hits as: delivered_hits
WITH originals AS (
    SELECT object_key FROM hit_files JOIN file_headers USING (object_key) WHERE status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY arrived_at, object_key) = 1
)
SELECT search_engine_domain, search_keyword, sum(revenue) AS revenue, count(*) AS files,
    min(report_date) AS first_date, max(report_date) AS last_date
FROM file_arrival_reports JOIN originals USING (object_key) GROUP BY ALL
