-- With hits as: delivered_hits
SELECT object_key, search_engine_domain, search_keyword, make_timestamp(epoch_us(arrived_at))::DATE AS report_date,
    revenue
FROM per_file_report_backfill JOIN hit_files ON object_key = source_file
