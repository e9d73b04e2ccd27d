-- With hits as: delivered_hits
WITH reports AS (
    SELECT source_file AS object_key, count(DISTINCT (search_engine_domain, search_keyword)) AS report_rows,
        sum(revenue) AS revenue, bool_or(earns_malformed) AS is_faulty
    FROM credit_variants WHERE variant = 'per_file' AND is_touch GROUP BY ALL
), uploads AS (
    SELECT 'input/' || string_split(object_key, '/')[-1] AS upload_key,
        make_timestamp(epoch_us(f.arrived_at))::DATE AS report_date,
        row_number() OVER (ORDER BY f.arrived_at, object_key) AS turn,
        CASE WHEN status != 'accepted' THEN 'bad_file' WHEN is_faulty THEN 'bad_product' ELSE 'done' END AS outcome,
        coalesce(report_rows, 0) AS own_rows, coalesce(revenue, 0) AS own_revenue
    FROM hit_files f JOIN file_headers USING (object_key) LEFT JOIN reports USING (object_key)
    WHERE status != 'ignored'
)
SELECT upload_key, report_date, count(*) AS runs, arg_max(outcome, turn) AS last_status,
    arg_max(own_rows, turn) FILTER (outcome = 'done') AS report_rows,
    arg_max(own_revenue, turn) FILTER (outcome = 'done') AS revenue
FROM uploads
GROUP BY ALL
